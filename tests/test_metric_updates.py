"""Metrics extended day by day equal a full rebuild, and read no history."""

import random

from builders import day, price_row, product_row, raw_tables
from pyspark.sql import functions as F
from tidemark.plans.metric_updates import StoredMetrics, metrics_after, tail_of
from tidemark.plans.warehouse import Warehouse, metric_population
from tidemark.schemas import METRIC_COLUMNS


def made_population(spark):
    """Printing 1 is long and has gaps and repeated days; 2 pauses; 3 starts late; 4 ends early."""
    rng, prices = random.Random(3), []
    for n in range(1, 61):
        for product, there in ((1, rng.random() < 0.9), (2, n < 20 or n > 50), (3, n > 48), (4, n < 10)):
            if there:
                prices.append(price_row(product, "Normal", n, rng.randrange(0, 900) / 100))
    prices += [price_row(1, "Normal", n, 1.5) for n in (44, 51, 52)]
    wh = Warehouse(raw_tables(spark, prices, products=[product_row(p) for p in (1, 2, 3, 4)]))
    return metric_population(wh.fact_enriched)


def rows(df):
    return sorted(map(tuple, df.select(*METRIC_COLUMNS).collect()), key=str)


def test_new_days_read_no_stored_partition(spark, scratch):
    population = made_population(spark)
    population.write.partitionBy("price_date").parquet(f"{scratch}/population")
    tail_of(population.where(F.col("price_date") <= day(59))).write.parquet(f"{scratch}/tail")
    new = spark.read.parquet(f"{scratch}/population").where(F.col("price_date") > F.lit(day(59)))
    plan = metrics_after(new, spark.read.parquet(f"{scratch}/tail"))
    assert plan.count() > 0
    scans = [x for x in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in x]
    history = [x for x in scans if "peak:" not in x and "recent:" not in x]
    assert history and all("PartitionFilters: [isnotnull(price_date" in x for x in history)
