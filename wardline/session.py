"""Spark session helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Dates in every layout are cut from UTC timestamps.
SESSION_TIME_ZONE = "UTC"


def build_session(
    master: str | None = None,
    app_name: str = "wardline",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    AQE stays on so that small lookups become broadcast joins only after
    their runtime size is known, skewed join partitions are split, and
    shuffle partitions are coalesced to the data actually produced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone: calendar dates are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; the jobs cut lineage
    and keep outputs there.  Only in local mode, when nothing is
    configured, a fresh scratch folder is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jvm_dir = spark.sparkContext.getCheckpointDir()
        root = jvm_dir or None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="wardline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wardline/{name}-{uuid.uuid4().hex[:12]}"


# Folders written by ``materialize`` since the enclosing ``passing_work`` began.
_passing: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("passing_work", default=None)


@contextmanager
def passing_work() -> Iterator[None]:
    """Delete what ``materialize`` wrote inside the block (or decorated function) when it ends.

    For jobs that have written their output by then; nothing they return may read those folders.
    """
    folders: list[tuple[SparkSession, str]] = []
    outer = _passing.set(folders)
    try:
        yield
    finally:
        _passing.reset(outer)
        for spark, folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()``, but stores columnar,
    compressed files instead of serialized rows, and later stages read
    only the columns they use.  Files live in the shared checkpoint folder,
    so the result survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    if (folders := _passing.get()) is not None:
        folders.append((spark, path))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
