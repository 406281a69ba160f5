"""Column expressions shared by the models and analyses (all built-in, JVM-side)."""

from tidemark.functions.columns import (
    AGE_BUCKETS,
    AGE_BUCKETS_WITH_TAIL,
    age_bucket,
    cents,
    median_of_cents,
    approx_median_of_cents,
    approx_distinct,
    pct_change,
    pct_change_cents,
    price_band,
    surrogate_key,
    to_money,
)

__all__ = [
    "AGE_BUCKETS",
    "AGE_BUCKETS_WITH_TAIL",
    "age_bucket",
    "cents",
    "median_of_cents",
    "approx_median_of_cents",
    "approx_distinct",
    "pct_change",
    "pct_change_cents",
    "price_band",
    "surrogate_key",
    "to_money",
]
