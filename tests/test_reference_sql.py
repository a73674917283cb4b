"""Every query that has reference SQL must return the same rows as DuckDB running it.

Runs at the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

import os

import pytest

from tests.helpers import assert_same_rows, duck
from tillroll.plans import baskets, customers, lines, loyalty, sales, series


def _pairs():
    out = []
    for mod in (lines, customers, sales, series, baskets, loyalty):
        for name in dir(mod):
            if not name.endswith("_SQL"):
                continue
            fn = getattr(mod, name[:-4].lower(), None)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                out.append(pytest.param(fn, getattr(mod, name), id=f"{mod.__name__.split('.')[-1]}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_query_matches_sql(spark, data_dir, folder, fn, sql):
    base = os.path.join(data_dir, folder)
    got = fn(spark, base).toPandas()
    want = duck(base, sql)
    assert_same_rows(got, want, rel=1e-6, abs_=1e-6)
