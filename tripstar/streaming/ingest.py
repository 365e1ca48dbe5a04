"""Streaming intake: load each newly arrived trip file exactly once.

A Structured Streaming file source watches the landing folder; its
checkpoint records which files were taken, so a stopped job resumes with
the files that arrived since. Each micro-batch is merged into the warehouse
by `run_batch` (the same tables as a batch load), with the file name ranked
first when de-duplicating so that the latest file wins.

Exactly once: a micro-batch replayed after a failure carries the same stream
and epoch id. A batch already merged completely is skipped; a batch interrupted
midway is merged again (merging is idempotent), and stored summaries that may
lack a part of it are recomputed completely instead of incrementally.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.plans.jobs import refresh_pending, run_batch
from tripstar.plans.warehouse import Warehouse
from tripstar.sources.schemas import RAW_TRIP_SCHEMA, TRIP_FIELDS
from tripstar.sources.trip_files import CSV_READ_OPTIONS, name_with_folder


def trip_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw text rows of trip files as they land under `landing/<year>/`."""
    df = (
        spark.readStream.schema(RAW_TRIP_SCHEMA).options(**CSV_READ_OPTIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(f"{landing.rstrip('/')}/*/*.csv")
    )
    return df.select(*TRIP_FIELDS, name_with_folder(F.col("_metadata.file_path")).alias("source_file"))


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it set up its checkpoint; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def _merge_micro_batch(wh: Warehouse, stream_id: Callable[[], str], at: dt.datetime | None):
    def merge(df: DataFrame, epoch_id: int) -> None:
        # Each checkpoint counts its epochs from 0, so the epoch alone does not name a batch.
        batch_id = f"stream-{stream_id()}-{epoch_id}"
        done = f"{wh.root}/_batches/done/batch_id={batch_id}"
        if wh.exists(done):
            return
        if wh.exists(wh.path("pending_refresh")) and wh.pending(batch_id)[1]:
            wh.note_pending(batch_id)  # merged before, perhaps in part: summaries are then recomputed
        run_batch(wh, df, at=at, batch_id=batch_id, priority=["source_file"])
        refresh_pending(wh, batch_id)
        wh.spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("overwrite").parquet(done)

    return merge


def ingest_new_files(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                     at: dt.datetime | None = None, max_files_per_trigger: int = 1,
                     available_now: bool = True):
    """Start the intake; with `available_now` it takes what has landed and stops."""
    stream = trip_file_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_merge_micro_batch(wh, lambda: _query_id(spark, checkpoint), at)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q
