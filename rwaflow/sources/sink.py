"""Writing run results: tables kept by run date, and the current-exposure table kept by merges.

Both are folders of versions. A version is written whole into a new folder and counts only once its marker file
exists, so a job that fails on the way leaves what readers saw before. Nothing is overwritten or deleted; folders
that are no longer read can be removed by the retention rules of the store. Read the tables with the functions here,
as the folder holds replaced versions too.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rwaflow.session import shuffles_dropped, sizes_unpacked
from rwaflow.sources.landing import latest_versions

MARKER = "_published"  # names the versions that its own one replaces, one on each line


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def _write_version(df: DataFrame, folder: str, replaces: tuple[str, ...] = ()) -> None:
    """Write `df` as the newest version in `folder`, and publish it once it is complete."""
    spark = df.sparkSession
    path, fs = _file_system(spark, folder)
    taken = [int(s.getPath().getName().split("-")[0]) for s in fs.listStatus(path)] if fs.exists(path) else []
    version = f"{folder}/{max(taken, default=0) + 1:09d}-{uuid.uuid4().hex}"
    with shuffles_dropped(spark), sizes_unpacked(spark):
        df.write.mode("errorifexists").parquet(version)
    marker, fs = _file_system(spark, f"{version}/{MARKER}")
    out = fs.create(marker, False)
    out.write(bytearray("\n".join(replaces), "utf-8"))
    out.close()


def _versions(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Published versions in `folder`, oldest first, each with the names of those it replaces."""
    path, fs = _file_system(spark, folder)
    found = {}
    for name in sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []:
        marker, _ = _file_system(spark, f"{folder}/{name}/{MARKER}")
        if fs.exists(marker):
            stream = fs.open(marker)
            found[name] = bytes(stream.readAllBytes()).decode().split()
            stream.close()
    return found


def _date_folder(path: str, run_date: dt.date | str) -> str:
    return f"{path.rstrip('/')}/run_date={run_date}"


def write_run_partition(df: DataFrame, path: str, run_date: dt.date | str) -> None:
    """Make `df` the rows of run_date in the table at `path`; other dates stay. An empty `df` empties the date."""
    _write_version(df, _date_folder(path, run_date))


def read_run_partition(spark: SparkSession, path: str, run_date: dt.date | str) -> DataFrame:
    """The rows of one run date, with the column run_date."""
    folder = _date_folder(path, run_date)
    versions = _versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no complete run of {run_date} in {path}")
    return spark.read.parquet(f"{folder}/{max(versions)}").withColumn("run_date", F.lit(str(run_date)).cast("date"))


def run_dates(spark: SparkSession, path: str) -> list[str]:
    """The run dates of the table at `path` that have a complete run, oldest first."""
    target, fs = _file_system(spark, path.rstrip("/"))
    names = [s.getPath().getName() for s in fs.listStatus(target)] if fs.exists(target) else []
    dates = sorted(name.removeprefix("run_date=") for name in names if name.startswith("run_date="))
    return [date for date in dates if _versions(spark, _date_folder(path, date))]


def merge_latest(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Add a batch to the keyed table at `target`, at a cost that depends on the batch alone.

    `read_current` settles which row of a key counts, so batches may come repeated or in any order.
    """
    _write_version(batch, target.rstrip("/"))


def _live(spark: SparkSession, target: str) -> tuple[DataFrame, list[str], bool]:
    """All rows of the versions that none replaces, their names, and whether they are one compacted version."""
    versions = _versions(spark, target)
    replaced = {name for names in versions.values() for name in names}
    live = [name for name in versions if name not in replaced]
    if not live:
        raise FileNotFoundError(f"no complete batch in {target}")
    rows = spark.read.parquet(*(f"{target}/{name}" for name in live))
    return rows, live, len(live) == 1 and bool(versions[live[0]])


def _current(spark: SparkSession, target: str, key: str, order: str) -> tuple[DataFrame, list[str]]:
    rows, live, settled = _live(spark, target)
    return rows if settled else latest_versions(rows, key=key, order=order), live


def read_current(spark: SparkSession, target: str, key: str = "exposure_id", order: str = "extracted_at") -> DataFrame:
    """The merged table: for each key the row with the latest `order`."""
    return _current(spark, target.rstrip("/"), key, order)[0]


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """Every row of the merged batches, replaced rows included, unless `compact` has settled them."""
    return _live(spark, target.rstrip("/"))[0]


def compact(spark: SparkSession, target: str, key: str = "exposure_id", order: str = "extracted_at") -> None:
    """Settle the batches merged so far into one version, so that reads need not; merges may go on meanwhile."""
    target = target.rstrip("/")
    rows, live = _current(spark, target, key, order)
    _write_version(rows, target, tuple(live))
