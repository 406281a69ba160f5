"""Continuous high-water-mark appends to the daily price fact."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.warehouse import Warehouse
from tidemark.schemas import FACT_COLUMNS
from tidemark.session import bounded_broadcast, materialize
from tidemark.sources.sinks import DAY_COMPRESSION, read_table_or_none

MAX_LANDING_DAYS = 40_000


def rows_above_mark(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows newer than everything that earlier landing days brought.

    ``rows`` carries ``landing_day``. ``stored`` (landing_day, price_date) is what
    other batches brought already. A landing day that is spread over several
    batches has the same mark in each of them: the greatest price date of the days
    before it.
    """
    days = rows.select("landing_day", "price_date")
    days = (days if stored is None else days.unionByName(stored)).groupBy("landing_day").agg(F.max("price_date").alias("_max"))
    earlier = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = days.select("landing_day", F.max("_max").over(earlier).alias("_mark"))
    kept = rows.join(bounded_broadcast(marks, MAX_LANDING_DAYS), "landing_day")
    return kept.where(F.col("_mark").isNull() | (F.col("price_date") > F.col("_mark"))).drop("_mark")


def _append_batch(catalog: Warehouse, fact_path: str, stream: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch owns a folder and replaces it when it is run again, so what a
        # stopped attempt left behind neither stays nor moves the mark.
        load = f"{stream}-{batch_id}"
        spark = batch.sparkSession
        rows = catalog.with_prices(batch).fact_enriched
        rows = materialize(rows.select(*FACT_COLUMNS, F.to_date("landed_at").alias("landing_day")), spark, "stream-batch")
        # One short row per batch and landing day tells the mark, so the fact itself is
        # read only for landing days that this batch continues.
        marks = read_table_or_none(spark, f"{fact_path}/_marks")
        earlier = None if marks is None else marks.where(F.col("load") != load)
        new = rows_above_mark(rows, None if earlier is None else earlier.select("landing_day", "price_date"))
        if earlier is not None:
            begun = [r[0] for r in rows.select("landing_day").distinct().join(earlier, "landing_day", "left_semi").collect()]
            if begun:
                stored = spark.read.parquet(fact_path).where((F.col("load") != load) & F.col("landing_day").isin(begun))
                same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*FACT_COLUMNS, "landing_day")]
                new = new.alias("n").join(stored.alias("s"), same, "left_anti")
        new = materialize(new, spark, "stream-new")
        new.write.mode("overwrite").option("compression", DAY_COMPRESSION).partitionBy("landing_day").parquet(f"{fact_path}/load={load}")
        newest = new.groupBy("landing_day").agg(F.max("price_date").alias("price_date")).coalesce(1)
        newest.write.mode("overwrite").parquet(f"{fact_path}/_marks/load={load}")

    return write


def start_fact_append(
    prices_stream: DataFrame, catalog: Warehouse, fact_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each micro-batch's newer fact rows to the fact table at ``fact_path``.

    ``catalog`` supplies the products, sets and lookups; its price feed is
    replaced by each batch. Landing days must arrive in order; how the rows of a
    day are split into batches does not matter, and rows that repeat in another
    batch count once.
    """
    stream = md5(checkpoint.encode()).hexdigest()[:12]
    writer = prices_stream.writeStream.foreachBatch(_append_batch(catalog, fact_path, stream)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
