"""Driving streaming queries to a committed result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quarry.streaming import tables


def run_to_table(result: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> None:
    """Run an aggregating stream in complete mode into a snapshot result table.

    With ``available_now`` the query processes everything that has arrived and
    stops; otherwise it keeps running.  The checkpoint holds the source
    offsets and the aggregation state, so a restart resumes where it stopped.
    """
    first = tables.first_version(result.sparkSession, table, checkpoint)
    q = (
        result.writeStream.outputMode("complete")
        .foreachBatch(tables.complete_output_sink(table, first))
        .option("checkpointLocation", checkpoint)
    )
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    if available_now:
        handle.awaitTermination()


def run_append(result: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> None:
    """Run an append-only stream into a Parquet file sink (exactly-once via its log)."""
    q = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    if available_now:
        handle.awaitTermination()


def run_batches(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> None:
    """Run a stream whose batches are handed to ``sink`` with their numbers; a replayed batch keeps its number."""
    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    if available_now:
        handle.awaitTermination()


def run_merging(stream: DataFrame, table: str, checkpoint: str, merge, available_now: bool = True) -> None:
    """Run a stream whose batches are merged into a snapshot table by ``merge``."""
    first = tables.first_version(stream.sparkSession, table, checkpoint)
    run_batches(stream, tables.merging_sink(table, merge, first), checkpoint, available_now)
