"""Session helpers: a local session for tools and tests, and the shared
checkpoint folder that iterative jobs use to cut lineage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "floodmesh") -> SparkSession:
    """A local session with adaptive execution on and the UI off.

    The static estimate of a Parquet scan is its compressed file size, which
    can be ten times smaller than the rows it holds; the compression factor
    corrects for that, so only tables that are small in memory are broadcast
    up front. Adaptive execution converts other joins on measured sizes.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "32MB")
        .config("spark.sql.sources.fileCompressionFactor", "10")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "64MB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the context if already set, else from ``spark.checkpoint.dir``.
    On a cluster this must be a shared file system; a job never falls back to
    a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative jobs need a shared folder to cut lineage"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for an intermediate table."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/floodmesh-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder (reliable, survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_made: list[list[str]] = []  # tables written inside each open ``intermediate_tables`` block


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller got from ``scratch_path`` in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``write_round`` writes within the block once the block is left.

    Results that read them must be written elsewhere before that.
    """
    paths: list[str] = []
    _made.append(paths)
    try:
        yield
    finally:
        _made.pop()
        for path in paths:
            remove_folder(spark, path)


def write_round(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used by pointer-doubling loops whose rounds join a table with itself:
    a written table starts every round from a plain scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if _made:
        _made[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to as many partitions as the session sets for shuffles.

    For small rows that much work or many rows follow from: adaptive execution
    would put them together in a few tasks by their size, but keeps a given number.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
