"""Price documents: JSON envelopes ``{"success", "errors", "totalItems", "results": [...]}``.

Each document carries its set and day in its path
``<YYYY-MM-DD>/<categoryId>/<groupId>/prices``. Bodies are parsed on the
executors with ``from_json``. Only a body that is not one JSON object is
unreadable; a field with a value of another type is cast if it can be, else null,
and the rest of its document stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import PRICE_COLUMNS, PRICE_DOCS

PATH_PATTERN = r"^(\d{4}-\d{2}-\d{2})/([^/]+)/([^/]+)/prices$"

# Values are read as text and cast afterwards, so that none can spoil its document.
RESULT = T.StructType([T.StructField(c, T.StringType()) for c in ("productId", "subTypeName", *PRICE_COLUMNS)])

ENVELOPE = T.StructType([T.StructField("success", T.VariantType()), T.StructField("results", T.ArrayType(RESULT))])

ROW_COLUMNS = ["productId", "groupId", "subTypeName", *PRICE_COLUMNS, "price_date"]


def parse_documents(docs: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """Documents with their parsed envelope and path parts.

    Adds ``doc_day`` (date), ``doc_group`` (long), ``envelope`` (struct),
    ``readable`` (the body is one JSON object) and ``failed`` (its ``success`` is
    JSON false).
    """
    # Inside brackets, text behind the object or a second object shows as such.
    bodies = F.from_json(F.concat(F.lit("["), body_col, F.lit("]")), T.ArrayType(ENVELOPE))
    envelope = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0)))
    is_false = (F.schema_of_variant("envelope.success") == "BOOLEAN") & ~F.try_variant_get("envelope.success", "$", "boolean")
    return docs.withColumn("envelope", envelope).select(
        "*",
        F.try_to_date(F.regexp_extract(path_col, PATH_PATTERN, 1), "yyyy-MM-dd").alias("doc_day"),
        F.regexp_extract(path_col, PATH_PATTERN, 3).try_cast("long").alias("doc_group"),
        F.col("envelope").isNotNull().alias("readable"),
        F.coalesce(is_false, F.lit(False)).alias("failed"),
    )


def _whole_number(text: str) -> F.Column:
    """A long from ``7`` or ``7.0``; null for anything else."""
    number = F.col(text).try_cast("decimal(38,9)")
    return F.when(number == F.floor(number), number.try_cast("long"))


def _rows(parsed: DataFrame, with_landed_at: bool = False) -> DataFrame:
    """One price row per element of ``results``, stamped with the path's set and day."""
    fetched = [F.col("fetched_at").alias("landed_at")] if with_landed_at else []
    return parsed.select(
        *fetched,
        F.col("doc_group").alias("groupId"),
        F.col("doc_day").alias("price_date"),
        F.explode("envelope.results").alias("r"),
    ).select(
        _whole_number("r.productId").alias("productId"),
        "groupId",
        F.col("r.subTypeName").alias("subTypeName"),
        *[F.col(f"r.{c}").try_cast("double").alias(c) for c in PRICE_COLUMNS],
        "price_date",
        *(["landed_at"] if with_landed_at else []),
    )


def read_archive_prices(docs: DataFrame, with_landed_at: bool = False) -> DataFrame:
    """Price rows of archive documents: ``success`` is ignored.

    A missing or null ``results`` gives no rows; unreadable bodies give none
    (see ``quarantined_documents``). Identical elements all stay. With
    ``with_landed_at`` rows carry the time when their document was fetched.
    """
    return _rows(parse_documents(docs).where(F.col("readable")), with_landed_at)


def parse_envelopes(docs: DataFrame) -> DataFrame:
    """Price rows of live responses: an envelope whose ``success`` is false yields no rows.

    A missing ``success`` counts as true. Failing and unreadable documents are
    reported by ``envelope_errors``.
    """
    parsed = parse_documents(docs)
    return _rows(parsed.where(F.col("readable") & ~F.col("failed")))


def envelope_errors(docs: DataFrame) -> DataFrame:
    """Documents the live route rejects: ``path``, ``reason`` ('unreadable' or 'failed')."""
    parsed = parse_documents(docs)
    reason = F.when(~F.col("readable"), "unreadable").when(F.col("failed"), "failed")
    return parsed.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantined_documents(docs: DataFrame) -> DataFrame:
    """Documents that cannot be landed as parsed rows, with one reason each.

    Reasons, checked in order: 'unreadable' (not a JSON object), 'failed'
    (``success`` is false), 'empty' (no ``results`` member, or null).
    """
    parsed = parse_documents(docs)
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("failed"), "failed")
        .when(F.col("envelope.results").isNull(), "empty")
    )
    return parsed.select("path", reason.alias("reason"), "fetched_at").where(F.col("reason").isNotNull())


def read_document_files(spark: SparkSession, root: str, category: str | int = "*") -> DataFrame:
    """Read unpacked ``<root>/<day>/<category>/<group>/prices`` files as documents.

    Each file is one document; its path relative to ``root`` becomes ``path``
    and the file's modification time ``fetched_at``. Groups without a file
    are simply absent.
    """
    glob = f"{root.rstrip('/')}/*/{category}/*/prices"
    raw = spark.read.text(glob, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    return raw.select(
        F.regexp_extract("_file", r"(\d{4}-\d{2}-\d{2}/[^/]+/[^/]+/prices)$", 1).alias("path"),
        "body",
        F.col("_mtime").cast("timestamp_ntz").alias("fetched_at"),
    ).select(*[f.name for f in PRICE_DOCS.fields])


def read_price_documents(spark: SparkSession, root: str, category: str | int = "*") -> DataFrame:
    """Price rows of the unpacked archive files below ``root`` for one category.

    Each record is stamped with the set and day of its file's path; sets
    without a file are simply absent; ``success`` is ignored (archive rules).
    """
    return read_archive_prices(read_document_files(spark, root, category))
