"""Approximate analyses stay within their stated error bounds of the exact ones."""

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.analyses import _decay_rows


def test_approx_decay_median_rank_within_one_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    wh = jobs.warehouse(spark, root)
    approx = {(r.rarity_tier, r.age_bucket): r for r in jobs.approx_release_decay_index(spark, root).collect()}
    exact = {(r.rarity_tier, r.age_bucket): r for r in jobs.release_decay_index(spark, root).collect()}
    cells = {}
    rows = _decay_rows(wh.metrics_enriched).select("rarity_tier", "age_bucket", (F.col("market_price") * 100).cast("long").alias("c"))
    for r in rows.collect():
        cells.setdefault((r.rarity_tier, r.age_bucket), []).append(r.c)
    assert set(cells) == set(approx) == set(exact)
    for key, values in cells.items():
        values.sort()
        n = len(values)
        m = round(approx[key].median_price * 100)
        assert m in values
        first, last = values.index(m), n - 1 - values[::-1].index(m)
        middle = (n - 1) / 2
        distance = 0 if first <= middle <= last else min(abs(first - middle), abs(last - middle))
        assert distance <= 0.01 * n
        assert approx[key].n_rows == exact[key].n_rows


def test_approx_distinct_counts_within_two_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    exact = {(r.rarity_tier, r.age_bucket): r for r in jobs.bucket_population(spark, root).collect()}
    approx = {(r.rarity_tier, r.age_bucket): r for r in jobs.approx_bucket_population(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        assert approx[k].n_rows == e.n_rows
        assert abs(approx[k].n_printings - e.n_printings) <= 0.02 * e.n_printings
    profile = {r.price_date: r for r in jobs.approx_daily_price_profile(spark, root).collect()}
    fact = jobs.warehouse(spark, root).fact
    truth = {r.price_date: r.n for r in fact.groupBy("price_date").agg(F.count_distinct("card_printing_key").alias("n")).collect()}
    assert set(profile) == set(truth)
    for d, n in truth.items():
        assert abs(profile[d].n_printings - n) <= 0.02 * n
