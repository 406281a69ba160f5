"""Small hand-built raw tables for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tidemark import schemas
from tidemark.sources.tables import RawTables

D0 = dt.date(2024, 6, 1)
LANDED = dt.datetime(2024, 6, 1, 4, 0)

TIERS = [
    ("Common", 1, "base", True),
    ("Rare", 1, "rare", True),
    ("None", 1, "excluded", False),
    ("Code Card", 1, "excluded", False),
]


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n - 1)


def price_row(product, subtype, n, market, group=1, low=None, landed=None):
    d = day(n)
    return (product, group, subtype, low, None, None, market, None, d, landed or dt.datetime.combine(d, dt.time(4)))


def product_row(product, group=1, attrs=(("Number", "001"), ("Rarity", "Common"))):
    ext = [(name, name, value) for name, value in attrs] if attrs is not None else None
    return (product, f"p{product}", f"p{product}", None, 71, group, None, "2024-01-01T00:00:00", 1, None, ext)


def raw_tables(
    spark: SparkSession,
    prices,
    products=None,
    sets=None,
    overrides=(),
    tiers=TIERS,
) -> RawTables:
    products = products if products is not None else [product_row(1)]
    sets = sets if sets is not None else [(1, "Set One", "S1", False, "2024-05-01T00:00:00", "2024-05-01T00:00:00", 71)]
    return RawTables(
        prices=spark.createDataFrame(prices, schemas.PRICES),
        products=spark.createDataFrame(products, schemas.PRODUCTS),
        card_sets=spark.createDataFrame(sets, schemas.CARD_SETS),
        rarity_tiers=spark.createDataFrame(list(tiers), schemas.RARITY_TIERS),
        release_overrides=spark.createDataFrame(list(overrides), schemas.RELEASE_OVERRIDES),
    )
