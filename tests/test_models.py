"""Least-squares forecasts obey the normal equations on each series' train rows."""

import os

import numpy as np
from tillroll.operators import series as S
from tillroll.plans import series as P


def test_linear_forecast_residual_laws(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    pdf = P._linear(spark, base).toPandas()
    assert len(pdf), "series with train rows give predictions"
    for _, g in pdf[pdf["split"] == "train"].groupby("series_key"):
        r = g["sales"].to_numpy(float) - g["predicted"].to_numpy(float)
        scale = np.abs(g["sales"].to_numpy(float)).sum() + 1.0
        assert abs(r.sum()) <= 1e-6 * scale
        for c in S.FEATURES:
            x = g[c].to_numpy(float)
            assert abs((r * x).sum()) <= 1e-6 * scale * (np.abs(x).max() + 1.0)
    test = P.linear_forecast(spark, base)
    assert test.columns == ["series_key", "day", "actual", "predicted"]
    assert test.count() == (pdf["split"] == "test").sum()
