"""Intermediate results as Parquet tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import shared_folder


def stored(df: DataFrame) -> DataFrame:
    """Write a result that later steps reuse, and read it back.

    The table survives lost executors and, being compressed and columnar, takes a
    fraction of the disk that a checkpoint of the same rows does.
    """
    path = f"{shared_folder(df.sparkSession, 'step')}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
