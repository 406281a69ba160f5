"""Typed readers for the raw warehouse inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one warehouse build, as lazy DataFrames.

    Products hold their attributes in a nested list, or, as landed, in the long table
    ``product_attributes``.
    """

    prices: DataFrame
    products: DataFrame
    card_sets: DataFrame
    rarity_tiers: DataFrame
    release_overrides: DataFrame
    price_docs: DataFrame | None = None
    product_attributes: DataFrame | None = None


TABLE_SCHEMAS = {
    "prices": schemas.PRICES,
    "products": schemas.PRODUCTS,
    "card_sets": schemas.CARD_SETS,
    "rarity_tiers": schemas.RARITY_TIERS,
    "release_overrides": schemas.RELEASE_OVERRIDES,
    "price_docs": schemas.PRICE_DOCS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    The path may be a single file or a folder of files, partitioned or not.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_price_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Read a landed price feed laid out as ``price_date=YYYY-MM-DD/`` folders.

    Columns are matched by name; a column missing from one day reads as null.
    """
    return spark.read.schema(schemas.PRICES).parquet(root)


def read_seed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Load a hand-kept CSV lookup with a header; blank cells are null.

    A cell holding the text ``None`` stays that string.
    """
    return spark.read.csv(path, header=True, schema=schema, nullValue="", emptyValue="")


def read_tables(spark: SparkSession, root: str, with_docs: bool = False) -> RawTables:
    """All raw inputs found below ``root``."""
    return RawTables(
        prices=read_table(spark, root, "prices"),
        products=read_table(spark, root, "products"),
        card_sets=read_table(spark, root, "card_sets"),
        rarity_tiers=read_table(spark, root, "rarity_tiers"),
        release_overrides=read_table(spark, root, "release_overrides"),
        price_docs=read_table(spark, root, "price_docs") if with_docs else None,
    )


def read_catalog(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The catalog tables below ``root``: ``(products, card_sets)``, typed."""
    return read_table(spark, root, "products"), read_table(spark, root, "card_sets")
