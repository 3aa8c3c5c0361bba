"""Sources and sinks on small made-up rows: workbook decoding, keyed merges, run-date partitions, the stream."""

import datetime as dt
import io
import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rwaflow.plans import jobs
from rwaflow.sources.sink import MARKER, compact, merge_latest, read_current, read_run_partition, write_run_partition
from rwaflow.streaming.exposure_stream import current_exposures, start_exposure_stream


def _xlsx(sheet_xml: str, shared: list[str] | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{items}</sst>')
    return buf.getvalue()


SHEET = (
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>d</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12.5</v></c><c r="C2" t="inlineStr"><is><t>2026-12-31</t></is></c></row>'
    '<row r="3"><c r="B3" t="inlineStr"><is><t></t></is></c><c r="C3" t="inlineStr"><is><t>2027-01-05</t></is></c></row>'
    "</sheetData></worksheet>"
)


def _versions(spark):
    rows = [
        ("E1", "C1", "100", dt.datetime(2027, 1, 1, 1)),
        ("E1", "C1", "150", dt.datetime(2027, 1, 9, 1)),
        ("E2", None, "7", dt.datetime(2027, 1, 2, 1)),
        ("E2", None, "7", dt.datetime(2027, 1, 2, 1)),
        ("E3", "C3", "5", dt.datetime(2027, 1, 3, 1)),
        ("E3", "C3", "6", dt.datetime(2027, 1, 20, 1)),
    ]
    return spark.createDataFrame(rows, "exposure_id string, customer_id string, outstanding_amt_lcy string, extracted_at timestamp")


def test_merge_is_order_free_and_idempotent(spark, scratch):
    df = _versions(spark)
    days = sorted({r[0] for r in df.select(F.to_date("extracted_at")).collect()})
    forward, backward = os.path.join(scratch, "f"), os.path.join(scratch, "b")
    for d in days:
        merge_latest(spark, forward, df.where(F.to_date("extracted_at") == F.lit(d)))
    for d in list(reversed(days)) + [days[0]]:
        merge_latest(spark, backward, df.where(F.to_date("extracted_at") == F.lit(d)))
    a = sorted(tuple(r) for r in read_current(spark, forward).collect())
    b = sorted(tuple(r) for r in read_current(spark, backward).collect())
    assert a == b
    assert [(r[0], r[2]) for r in a] == [("E1", "150"), ("E2", "7"), ("E3", "6")]


def test_run_partition_replaces_only_its_date(spark, scratch):
    target = os.path.join(scratch, "results")
    one = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "k string, v double")
    write_run_partition(one, target, "2026-11-30")
    write_run_partition(one.limit(1), target, "2026-12-31")
    write_run_partition(one, target, "2026-12-31")
    write_run_partition(one, target, "2026-12-31")
    assert read_run_partition(spark, target, "2026-12-31").count() == 2
    assert read_run_partition(spark, target, "2026-11-30").count() == 2


def _failing(df):
    """The same rows, but for a task that fails once it gets to a row."""
    return df.withColumn("k", F.when(F.col("k").isNotNull(), F.raise_error(F.lit("lost"))).otherwise(F.col("k")))


def test_failed_run_leaves_the_previous_rows(spark, scratch):
    target = os.path.join(scratch, "results")
    one = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "k string, v double")
    write_run_partition(one, target, "2026-12-31")
    with pytest.raises(Exception, match="lost"):
        write_run_partition(_failing(one), target, "2026-12-31")
    assert read_run_partition(spark, target, "2026-12-31").count() == 2


def test_empty_run_replaces_its_date_and_stays_readable(spark, scratch):
    target = os.path.join(scratch, "results")
    one = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "k string, v double")
    write_run_partition(one.where("false"), target, "2026-11-30")
    write_run_partition(one, target, "2026-12-31")
    write_run_partition(one.where("false"), target, "2026-12-31")
    for date in ("2026-11-30", "2026-12-31"):
        got = read_run_partition(spark, target, date)
        assert got.columns == ["k", "v", "run_date"] and got.count() == 0
    with pytest.raises(FileNotFoundError):
        read_run_partition(spark, target, "2026-10-31")


def test_merge_stopped_halfway_loses_nothing_and_compaction_keeps_the_rows(spark, scratch):
    df = _versions(spark)
    target = os.path.join(scratch, "current")
    merge_latest(spark, target, df.where("outstanding_amt_lcy in ('150', '7', '5')"))
    merge_latest(spark, target, df.where("outstanding_amt_lcy in ('6')"))
    newest = max(os.listdir(target))
    os.rename(os.path.join(target, newest, MARKER), os.path.join(scratch, "marker"))  # as if stopped before publishing
    rows = lambda: sorted((r[0], r[2]) for r in read_current(spark, target).collect())
    assert rows() == [("E1", "150"), ("E2", "7"), ("E3", "5")]
    merge_latest(spark, target, df.where("outstanding_amt_lcy in ('6')"))
    assert rows() == [("E1", "150"), ("E2", "7"), ("E3", "6")]
    compact(spark, target)
    assert rows() == [("E1", "150"), ("E2", "7"), ("E3", "6")]
    merge_latest(spark, target, df.where("outstanding_amt_lcy = '100'"))
    assert rows() == [("E1", "150"), ("E2", "7"), ("E3", "6")]


def test_stream_restarts_without_loss_or_double_counting(spark, scratch):
    source, target, progress = (os.path.join(scratch, n) for n in ("in", "current", "progress"))
    full = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3]) for r in _versions(spark).collect()],
        "exposure_id string, customer_id string, outstanding_amt_lcy string, extracted_at timestamp",
    )
    from rwaflow.schemas import EXPOSURE

    typed = full.select(*[F.col(f.name) if f.name in full.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EXPOSURE.fields])
    ordered = [r for r in typed.orderBy("extracted_at").collect()]
    for row in ordered[:3]:
        spark.createDataFrame([row], EXPOSURE).coalesce(1).write.mode("append").parquet(source)
    start_exposure_stream(spark, source, target, progress).awaitTermination()
    for row in ordered[3:]:
        spark.createDataFrame([row], EXPOSURE).coalesce(1).write.mode("append").parquet(source)
    start_exposure_stream(spark, source, target, progress).awaitTermination()
    got = sorted((r["exposure_id"], r["outstanding_amt_lcy"]) for r in current_exposures(spark, target).collect())
    assert got == [("E1", "150"), ("E2", "7"), ("E3", "6")]


def test_a_replaced_workbook_counts_after_forget_runs(spark, small_dir, scratch):
    grid = spark.read.parquet(f"{small_dir}/param_sheet.parquet")
    os.symlink(f"{small_dir}/exposure.parquet", f"{scratch}/exposure.parquet")
    grid.write.parquet(f"{scratch}/param_sheet.parquet")
    before = jobs.parameter_load(spark, scratch).count()
    grid.where("false").write.mode("overwrite").parquet(f"{scratch}/param_sheet.parquet")
    jobs.forget_runs()
    assert before > 0 and jobs.parameter_load(spark, scratch).count() == 0
