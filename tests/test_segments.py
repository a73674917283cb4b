"""The segmentation job's files, read back, over lines made up for the test."""

import datetime as dt

from tillroll.plans import segments


def test_every_report_is_written_and_ids_come_back_whole(spark, tmp_path):
    ids = ["7", "7 ", 'A"1', "B,2", *map(str, range(100, 120))]
    rows = [(f"{c}-{n}", "P", "MUG", 1 + k % 3, dt.datetime(2024, 1, 1 + k % 20), 10.0 + 5 * (k % 2), c,
             "France") for k, c in enumerate(ids) for n in range(1 + k % 4)]
    rows.append(("x", "P", "MUG", 1, dt.datetime(2024, 1, 1), 1.0, None, "France"))
    lines = spark.createDataFrame(rows, "invoice string, stock_code string, description string, "
                                        "quantity long, invoice_ts timestamp_ntz, price double, "
                                        "customer_id string, country string")
    found = segments.segment_lines(lines, str(tmp_path))

    def back(name):
        return spark.read.options(**segments.CSV_OPTIONS).csv(f"{tmp_path}/{name}").collect()

    assert sorted(r.customer_id for r in back("customers")) == sorted(ids)
    assert sorted(r.customer_id for r in found.collect()) == sorted(ids)
    assert sum(int(r.customer_count) for r in back("summary")) == len(ids)
    assert [int(r.k) for r in sorted(back("k_sweep"), key=lambda r: int(r.k))] == list(range(2, 11))
    assert [r.missing_customer for r in back("cleaning_audit")] == ["1"]
    assert [r.feature for r in sorted(back("outlier_audit"), key=lambda r: r.step)] == [
        "monetary", "frequency", "recency", "total"]
