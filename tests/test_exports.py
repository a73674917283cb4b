"""Reading CSV exports; the files are made up for the test."""

import datetime as dt

import pytest

from tillroll.sources.exports import read_transactions

HEADER = 'InvoiceNo, unit price ,Description,Quantity,"InvoiceDate",Customer ID,Country,StockCode,Till\r\n'


def test_texts_come_back_as_written(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes((HEADER +
        '001,2.5,"CAFÉ ""NOËL"", big\r\nand round ",-3,2024-02-29 08:05:00, 07 ,EIRE,85123A,4\r\n'
        'C2,NaN,null,10,2/9/2024 7:30,N/A,,"",5\r\n'
        'C3,1e-3, na ,0,2024-01-01 00:00:00,nan,France, x,6\r\n').encode("iso-8859-1"))
    found = read_transactions(spark, str(tmp_path)).collect()
    assert list(map(tuple, found)) == [
        ("001", "85123A", 'CAFÉ "NOËL", big\r\nand round ', -3, dt.datetime(2024, 2, 29, 8, 5), 2.5, " 07 ", "EIRE"),
        ("C2", None, None, 10, dt.datetime(2024, 2, 9, 7, 30), None, None, None),
        ("C3", " x", " na ", 0, dt.datetime(2024, 1, 1), 0.001, None, "France")]


@pytest.mark.parametrize("header, message", [
    ("Invoice,StockCode,Description,Quantity,InvoiceDate,Customer ID,Country", "price"),
    ("Invoice,Invoice No,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country", "invoice")])
def test_a_header_that_does_not_fit_is_named(spark, tmp_path, header, message):
    (tmp_path / "a.csv").write_text(header + "\n")
    with pytest.raises(ValueError, match=message):
        read_transactions(spark, str(tmp_path))


def test_an_unreadable_date_stops_the_import(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "1,1,A,1,yesterday,7,EIRE,85123A,4\n")
    with pytest.raises(Exception, match="yesterday"):
        read_transactions(spark, str(tmp_path)).collect()


def test_a_date_is_parsed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "1,1,A,1,,7,EIRE,85123A,4\r\n1,1,A,1,2/9/2024 7:30,7,EIRE,85123A,4\r\n",
                                     newline="")
    lines = read_transactions(spark, str(tmp_path))
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") == 1
    assert [r.invoice_ts for r in lines.collect()] == [None, dt.datetime(2024, 2, 9, 7, 30)]


def test_other_line_ends(spark, tmp_path):
    text = HEADER + '1,1,"two\nlines",1,2024-01-01 00:00:00,7,EIRE,85123A,"4"\r\n'
    (tmp_path / "a.csv").write_bytes(text.replace("\r\n", "\n").encode())
    row = read_transactions(spark, str(tmp_path)).first()
    assert (row.description, row.stock_code) == ("two\nlines", "85123A")
