"""Continuous write-once landing of archive price documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import bounded_broadcast
from tidemark.sources.documents import quarantined_documents, read_archive_prices
from tidemark.sources.landing import MAX_CALENDAR_DAYS, landed_days


def rows_for_unlanded_days(docs_stream: DataFrame, prices: DataFrame) -> DataFrame:
    """Element rows of readable documents for days the feed lacked when the stream started.

    The landed days are a static lookup (one row per day, size-checked before
    it is broadcast); documents of one day arriving in different batches are
    all landed.
    """
    landed = bounded_broadcast(landed_days(prices), MAX_CALENDAR_DAYS)
    return read_archive_prices(docs_stream).join(landed, "price_date", "left_anti")


def start_document_landing(
    docs_stream: DataFrame,
    prices: DataFrame,
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the landing query and the quarantine query.

    Both use the file sink, whose commit log makes each micro-batch's output
    visible exactly once, so a restart from the checkpoint neither loses nor
    repeats a document.
    """

    def trigger(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")

    land = trigger(
        rows_for_unlanded_days(docs_stream, prices)
        .writeStream.format("parquet")
        .partitionBy("price_date")
        .option("path", landing_path)
        .option("checkpointLocation", f"{checkpoint}/landing")
    ).start()
    quarantine = trigger(
        quarantined_documents(docs_stream)
        .where(F.col("reason") == "unreadable")
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    ).start()
    return [land, quarantine]
