"""Forecast models and their comparison, on small series with known answers."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pytest
from tillroll.operators.series import observed

DAY = dt.date(2024, 1, 1)


def rows(key, values, train):
    return [(key, DAY + dt.timedelta(i), float(v), "train" if i < train else "test")
            for i, v in enumerate(values)]


def test_series_are_dealt_out_to_all_partitions(spark):
    points = spark.createDataFrame([(f"s{i}", DAY, 1.0) for i in range(50)], "series_key string, day date, sales double")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert observed(points).rdd.getNumPartitions() == parts > 1
