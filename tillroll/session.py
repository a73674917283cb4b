"""Session helpers: a configured SparkSession and shared scratch folders."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the operators assume: UTC session clock (all timestamps are zone-less
# wall-clock values), adaptive execution with skew handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stored intermediate results go once no query refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "tillroll",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the settings the library expects."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result that later steps reuse.

    With a checkpoint folder configured the rows are written there, so a lost
    executor does not force recomputation of the whole plan; otherwise the
    result is persisted (memory, spilling to disk) and rebuilt from lineage if
    an executor is lost.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs.

    Order of choice: the ``tillroll.output.dir`` setting, then a folder beside
    the checkpoint folder, then (local mode only) a new temporary folder.
    """
    base = spark.conf.get("tillroll.output.dir", None)
    if not base:
        ck = checkpoint_dir(spark)
        if ck:
            base = ck.rstrip("/") + "-outputs"
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set tillroll.output.dir or spark.checkpoint.dir to a shared folder")
        return tempfile.mkdtemp(prefix=f"tillroll-{name}-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Functions that run inside tasks can then import it, whether or not it is
    installed there.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="tillroll-code-"), "tillroll"), "zip",
        root_dir=os.path.dirname(here), base_dir=os.path.basename(here))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
