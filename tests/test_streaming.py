"""Streaming jobs agree with their batch counterparts and survive restarts."""

import os
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import loads
from tidemark.sources.tables import read_table
from tidemark.streaming.fact import start_fact_append
from tidemark.streaming.monitor import read_monitor, start_feed_monitor
from tidemark.streaming.sources import read_table_stream
from tidemark.testing import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def copy_table(data_dir, name, dest):
    """A folder of table files that the test can grow, as a feed would."""
    os.makedirs(dest, exist_ok=True)
    shutil.copy(data_dir / "sf0.001" / f"{name}.parquet", f"{dest}/part-0.parquet")


def test_feed_monitor_matches_batch_and_restarts(spark, data_dir, scratch):
    """Every day and many printings stand in several files, which arrive one per batch."""
    prices = read_table(spark, str(data_dir / "sf0.001"), "prices")
    feed = f"{scratch}/feed/prices.parquet"
    table, ckpt = f"{scratch}/monitor", f"{scratch}/ckpt"
    for parts in (2, 1):  # the second write brings late rows to a stream that was stopped
        prices.repartition(parts).write.mode("append").parquet(feed)
        stream = read_table_stream(spark, f"{scratch}/feed", "prices", max_files_per_trigger=1)
        start_feed_monitor(stream, table, ckpt).awaitTermination()
    assert len(list(Path(table).glob("batch=*"))) == 3
    printing = F.when(F.col("productId").isNotNull() & F.col("subTypeName").isNotNull(), F.struct("productId", "subTypeName"))
    expected = prices.groupBy("price_date").agg(
        2 * F.count(F.lit(1)), F.count_distinct(printing), F.min("landed_at"), F.max("landed_at")
    )
    assert_same_rows(rows(read_monitor(spark, table)), rows(expected))


def test_fact_stream_equals_replay_and_is_idempotent(spark, data_dir, scratch):
    feed = f"{scratch}/feed"
    copy_table(data_dir, "prices", f"{feed}/prices.parquet")
    root = str(data_dir / "sf0.001")
    wh = jobs.warehouse(spark, root)
    fact_path, ckpt = f"{scratch}/fact", f"{scratch}/ckpt"
    for _ in range(2):
        start_fact_append(read_table_stream(spark, feed, "prices"), wh, fact_path, ckpt).awaitTermination()
    streamed = spark.read.schema(wh.fact.schema).parquet(fact_path).select(*wh.fact.columns)
    assert_same_rows(rows(streamed), rows(loads.replay_daily_increments(wh.fact_enriched)))


def test_fact_stream_does_not_depend_on_batch_borders(spark, data_dir, scratch):
    """Each landing day in two files, one file per batch, with rows that stand in both."""
    root = str(data_dir / "sf0.001")
    prices = read_table(spark, root, "prices")
    days = [r[0] for r in prices.groupBy(F.to_date("landed_at").alias("d")).count().orderBy("d").select("d").tail(3)]
    prices = prices.where(F.to_date("landed_at").isin(days)).persist()
    half = F.pmod(F.xxhash64("productId", "subTypeName", "price_date"), F.lit(10))
    for k, day in enumerate(days):
        rows_of_day = prices.where(F.to_date("landed_at") == F.lit(day))
        for part, chosen in enumerate((half < 6, half > 4)):
            path = f"{scratch}/parts/{k}{part}"
            rows_of_day.where(F.coalesce(chosen, F.lit(True))).coalesce(1).write.parquet(path)
            os.makedirs(f"{scratch}/feed/prices.parquet", exist_ok=True)
            (file,) = Path(path).glob("*.parquet")
            shutil.copy(file, f"{scratch}/feed/prices.parquet/{k}{part}.parquet")
            os.utime(f"{scratch}/feed/prices.parquet/{k}{part}.parquet", (1000 + 10 * k + part,) * 2)
    wh = jobs.warehouse(spark, root)
    expected = rows(loads.replay_daily_increments(wh.with_prices(prices).fact_enriched))
    assert expected
    fact_path = f"{scratch}/fact"
    for checkpoint in ("one", "one", "two"):  # a restart, and a stream that starts over
        stream = read_table_stream(spark, f"{scratch}/feed", "prices", max_files_per_trigger=1)
        start_fact_append(stream, wh, fact_path, f"{scratch}/{checkpoint}").awaitTermination()
        streamed = spark.read.schema(wh.fact.schema).parquet(fact_path).select(*wh.fact.columns)
        assert_same_rows(rows(streamed), expected)
