"""Seeds, ad-hoc SQL views and the scheduled daily run."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans.daily_run import run_daily_refresh
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.tables import read_seed, read_tables


def test_seed_blank_is_null_and_none_is_text(spark, scratch):
    path = f"{scratch}/tiers.csv"
    with open(path, "w") as f:
        f.write("rarity,card_count,rarity_tier,is_analysis_eligible\nNone,3,excluded,false\nRare,,rare,true\n")
    rows = read_seed(spark, path, schemas.RARITY_TIERS).collect()
    assert rows[0]["rarity"] == "None" and rows[0]["is_analysis_eligible"] is False
    assert rows[1]["card_count"] is None


def test_views_answer_sql(spark, data_dir):
    wh = Warehouse(read_tables(spark, str(data_dir / "sf0.001")))
    names = wh.register_views()
    assert "fct_price_metrics" in names
    n = spark.sql("SELECT count(*) FROM fct_card_price_daily WHERE is_presale").first()[0]
    assert n == wh.fact.where(F.col("is_presale")).count()


def test_daily_run_refuses_to_publish_on_errors(spark, data_dir, scratch):
    raw = read_tables(spark, str(data_dir / "sf0.001"), with_docs=True)
    report = {(r["step"], r["item"]): r for r in run_daily_refresh(spark, raw, scratch, "2025-04-30").collect()}
    errors = [k for k, r in report.items() if k[0] == "check" and r["status"] == "error"]
    # The feed misses whole days, which the calendar-gap check (error) reports.
    assert ("check", "daily_price_fact.price_date:no_date_gaps") in errors
    assert report[("publish", "run")]["status"] == "failed"
    assert ("fact", "rows_appended") not in report


def test_daily_run_lands_loads_and_is_idempotent(spark, data_dir, scratch):
    raw = read_tables(spark, str(data_dir / "sf0.001"), with_docs=True)

    def run():
        out = run_daily_refresh(spark, raw, scratch, "2025-04-30", publish_despite_errors=True).collect()
        return {(r["step"], r["item"]): r for r in out}

    first = run()
    assert first[("publish", "run")]["status"] == "published"
    assert first[("land", "rows_landed")]["failures"] > 0
    n_fact = spark.read.parquet(f"{scratch}/fact").count()
    assert first[("fact", "rows_appended")]["failures"] == n_fact
    again = run()
    assert again[("land", "rows_landed")]["failures"] == 0
    assert again[("fact", "rows_appended")]["failures"] == 0
    fact = spark.read.parquet(f"{scratch}/fact")
    assert fact.count() == n_fact
    assert fact.groupBy("card_printing_key", "price_date").count().where("count > 1").count() == 0
    assert first[("metrics", "rows_added")]["failures"] == spark.read.parquet(f"{scratch}/metrics").count() > 0
    assert again[("metrics", "rows_added")]["failures"] == 0
