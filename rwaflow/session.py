"""Session helpers: recommended settings, the shared checkpoint folder, lineage cuts."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. AQE re-plans joins at run time: it turns a join into a broadcast
# only when the measured side is small, and splits skewed partitions (a customer may own a third of the
# book). ANSI mode stays on; the code uses try_cast and try_divide where a value may be unusable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "rwaflow", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (used by scripts and tests)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def staging_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, shared by driver and executors: spark.checkpoint.dir, else the warehouse folder."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staged"
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


# Stages by application and thread, so that jobs running side by side do not delete each other's.
_staged: dict[tuple[str, int], list[str]] = {}


def _stages(spark: SparkSession) -> list[str]:
    return _staged.setdefault((spark.sparkContext.applicationId, threading.get_ident()), [])


# Makes Spark delete the shuffle files of a statement when it ends, not when the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Stored tables of codes and flags take about ten times their file size in memory. Spark plans with the file size unless told,
# and then broadcasts tables of customers and accounts, which grow with the book, through the driver.
FILE_SIZE_FACTOR = "spark.sql.sources.fileCompressionFactor"
_lock = threading.Lock()
_held: dict[tuple[str, str], list] = {}  # by application and setting: blocks in progress, and the session's own value


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a setting of the session until the last of the blocks that run side by side has ended."""
    held = (spark.sparkContext.applicationId, key)
    with _lock:
        state = _held.setdefault(held, [0, spark.conf.get(key, None)])
        state[0] += 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            state[0] -= 1
            if not state[0]:
                del _held[held]
                spark.conf.unset(key) if state[1] is None else spark.conf.set(key, state[1])


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Writes in this block leave no shuffle files behind; nothing reads them again once the table is stored."""
    return _setting(spark, SHUFFLE_CLEANUP, "true")


def sizes_unpacked(spark: SparkSession) -> AbstractContextManager[None]:
    """Joins that run in this block broadcast a stored table only if it is small in memory, not just as a file."""
    return _setting(spark, FILE_SIZE_FACTOR, "10")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute a stage once for several consumers and cut its lineage.

    The stage is written as a Parquet table below `staging_root` and read back, so a lost executor does not
    force a recompute, later plans start from the stored files, and each consumer reads only its columns.
    """
    spark = df.sparkSession
    path = f"{staging_root(spark)}/rwaflow-{name}-{uuid.uuid4().hex}"
    with shuffles_dropped(spark):
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    _stages(spark).append(path)
    return spark.read.schema(df.schema).parquet(path)


def release_staged(spark: SparkSession, since: int = 0, keep: int = 0) -> None:
    """Delete the stages that this thread has written in the session after its first `since` ones, but for the last `keep`.

    DataFrames that read a deleted stage end with it.
    """
    paths = _stages(spark)
    gone = paths[since : len(paths) - keep]
    for path in gone:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    paths[:] = [path for path in paths if path not in gone]


def staged_count(spark: SparkSession) -> int:
    """How many stages this thread holds in the session, for `release_staged`."""
    return len(_stages(spark))


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: `rwaflow.output.dir` if set, else a new one below `staging_root`."""
    return (spark.conf.get("rwaflow.output.dir", None) or scratch_folder(spark, "results")).rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for a job's own tables, below `staging_root`."""
    return f"{staging_root(spark)}/rwaflow-{name}-{uuid.uuid4().hex}"
