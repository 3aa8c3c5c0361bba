"""Keeping the current exposure table up to date as extract files arrive.

The extract folder is read as a file stream with the declared exposure schema. Each micro-batch is merged
into the current table (latest extracted_at per exposure_id wins) through `foreachBatch`. The file source
records which files it has read in the query's checkpoint folder, so a stopped job restarts where it left
off. The merge is idempotent and order-free, so a micro-batch replayed after a failure changes nothing;
late corrections are never dropped because no watermark discards them: the current table itself is the
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rwaflow.schemas import EXPOSURE
from rwaflow.sources.sink import merge_latest, read_current


def start_exposure_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    progress_dir: str,
    files_per_batch: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging the Parquet extract files under `source_dir` into the table at `target`.

    progress_dir holds the stream's progress (read files, batch ids); keep it on shared storage and reuse
    it to restart. With available_now the query processes what has arrived and stops.
    """
    stream = spark.readStream.schema(EXPOSURE).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, target, batch)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", progress_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_exposures(spark: SparkSession, target: str) -> DataFrame:
    """The current exposure table kept by the stream (raw columns, one row per exposure_id)."""
    return read_current(spark, target)
