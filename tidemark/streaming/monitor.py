"""Continuous monitoring of the landed feed: rows, printings and landing times per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_SERIES = ["price_date", "productId", "subTypeName"]


def _write_partial(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch owns a folder and replaces it when it is run again.
        partial = batch.groupBy(*_SERIES).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        partial.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def start_feed_monitor(prices_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the monitor table at ``table_path`` up to date from a price stream.

    Each batch adds one row per day and printing that it brought, so the stream
    holds no state and late rows count like others. A table belongs to one
    checkpoint; a stream that starts over needs a new table. :func:`read_monitor`
    combines the batches.
    """
    writer = prices_stream.writeStream.foreachBatch(_write_partial(table_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monitor(spark: SparkSession, table_path: str) -> DataFrame:
    """Per price day: rows, distinct printings, first and last landing time.

    Rows without a product id or printing type count as rows, not as printings.
    """
    landing = [F.min("first_landed_at").alias("first_landed_at"), F.max("last_landed_at").alias("last_landed_at")]
    series = spark.read.parquet(table_path).groupBy(*_SERIES).agg(F.sum("n_rows").alias("n_rows"), *landing)
    return series.groupBy("price_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(F.col("productId").isNotNull() & F.col("subTypeName").isNotNull()).alias("n_printings"),
        *landing,
    )
