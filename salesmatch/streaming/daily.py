"""Daily sales totals maintained by Structured Streaming.

Invoice lines arrive as files in a folder.  Each micro-batch is cleaned
and added to running per-day totals held in the state store; there is
no watermark, because a line days or weeks late must still count towards
its own day, and the state is one row per calendar day, so it stays
small however long the stream runs.  In ``update`` mode every batch
emits the days whose totals changed, and those rows are merged into the
result table by day.

The checkpoint records which files were consumed and the state after
each batch, so a restart after a stop resumes where it stopped.  A batch
that is replayed writes the same day totals again, and the merge by day
makes that harmless, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmatch.operators.cleaning import clean_invoice_lines
from salesmatch.operators.sales import daily_aggregate, daily_rows
from salesmatch.operators.upsert import merge_by_key
from salesmatch.schemas import INVOICE_LINES

# The running state holds one row per calendar day, so a few state partitions suffice at any volume;
# the input is pre-aggregated per task before it reaches them.
STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_daily_totals_stream(spark: SparkSession, source: str, result_table: str, result_root: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True, file_glob: str | None = None,
                              state_partitions: int | None = STATE_PARTITIONS) -> StreamingQuery:
    """Start the stream from the Parquet files in the folder ``source`` into ``result_table``.

    ``file_glob`` limits the files read to names matching it.  With
    ``available_now`` the query consumes every file present and stops;
    otherwise it keeps polling for new files.  ``state_partitions`` sets
    the number of state partitions of a new query (a restarted query keeps
    the number in its checkpoint); ``None`` keeps the session's shuffle
    partition count.
    """
    reader = spark.readStream.schema(INVOICE_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    totals = daily_aggregate(clean_invoice_lines(lines))

    def publish(changed: DataFrame, batch_id: int) -> None:
        merge_by_key(daily_rows(changed), result_table, result_root, ["invoice_date"])

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    # The query copies the session's settings when it starts, so the caller's value is restored at once.
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def run_daily_totals_stream(spark: SparkSession, source: str, result_table: str, result_root: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            file_glob: str | None = None) -> DataFrame:
    """Consume every file present under ``source``, then return the result table."""
    query = start_daily_totals_stream(spark, source, result_table, result_root, checkpoint,
                                      max_files_per_trigger, file_glob=file_glob)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # Batches are merged from the stream's own session; drop this session's cached table location.
    spark.catalog.refreshTable(result_table)
    return spark.table(result_table)
