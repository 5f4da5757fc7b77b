"""Session helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "encore") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data that the cluster names in ``spark.checkpoint.dir``.

    Where it is not set, a local session gets a temporary folder of its own. On
    a cluster that would be a folder no other machine sees, so there it has to
    be set.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = tempfile.mkdtemp(prefix="encore-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new folder name for a job's own output, under the shared checkpoint folder. It is not created here."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder.

    Used where a plan would otherwise compute the same expensive rows several
    times. The files outlive lost executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_down(df: DataFrame) -> DataFrame:
    """As :func:`materialize`, but stored by columns: long tables of wide rows take a fraction of the space that way.

    The rows' partitions may change. Like checkpoints, the files stay in the shared folder.
    """
    path = scratch_location(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class session_setting:
    """Set a session setting for the duration of a ``with`` block, then restore the caller's value."""

    def __init__(self, spark: SparkSession, key: str, value: str):
        self.spark, self.key, self.value = spark, key, value

    def __enter__(self):
        self.before = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)
        return self

    def __exit__(self, *exc):
        if self.before is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.before)
        return False


def dynamic_partition_overwrite(spark: SparkSession) -> session_setting:
    """Within the block, an overwrite replaces only the partitions it writes."""
    return session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def few_listing_tasks(spark: SparkSession) -> session_setting:
    """Within the block, long lists of files are looked up by a few tasks for each core, not by one task for each file."""
    return session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
