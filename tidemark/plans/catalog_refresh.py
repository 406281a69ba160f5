"""Landing a catalog pull as flat tables, and building the dimension from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tidemark.operators import checks as C
from tidemark.plans import quality
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.catalog import flatten_catalog
from tidemark.sources.tables import RawTables
from tidemark.sources.versions import VersionedTables, content_mark

CATALOG_TABLES = ("card_sets", "products", "product_attributes")


def land_catalog(products: DataFrame, card_sets: DataFrame, tables: VersionedTables) -> bool:
    """Replace the landed sets, products and attributes by those of a new pull.

    The three tables switch together, after the catalog checks passed on what was
    written; a failed check raises and leaves the earlier catalog in place. A pull
    with the same content as the landed one writes nothing. Returns whether it changed.
    """
    flat, attributes = flatten_catalog(products)
    pull = dict(zip(CATALOG_TABLES, (card_sets, flat, attributes)))
    landed = {name: tables.read(name) for name in CATALOG_TABLES}
    if all(landed[n] is not None and content_mark(landed[n]) == content_mark(pull[n]) for n in CATALOG_TABLES):
        return False
    versions = [tables.write(name, rows) for name, rows in pull.items()]
    sets, flat, attributes = map(tables.read_version, versions)
    try:
        C.enforce(C.summarize(quality.catalog_checks(flat, attributes, sets)))
    except C.QualityGateError:
        for version in versions:
            tables.discard(version)
        raise
    tables.publish(versions)
    return True


def with_landed_catalog(raw: RawTables, tables: VersionedTables) -> RawTables:
    """The same feed and lookups with the catalog that was landed last."""
    sets, products, attributes = map(tables.read, CATALOG_TABLES)
    return replace(raw, card_sets=sets, products=products, product_attributes=attributes)


def refresh_catalog(raw: RawTables, tables: VersionedTables) -> DataFrame:
    """Land the catalog of ``raw``, rebuild the printing dimension from it and replace its table.

    The dimension is built from the landed tables alone; ``raw`` gives only the price
    feed and the lookups. Products that the new pull lacks leave the dimension.
    """
    land_catalog(raw.products, raw.card_sets, tables)
    dimension = tables.write("printing_dimension", Warehouse(with_landed_catalog(raw, tables)).dimension)
    tables.publish([dimension])
    return tables.read_version(dimension)
