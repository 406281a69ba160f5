"""Documents with the same text, compared by lists of chunk identifiers.

Each text is cut where its own content says so, so that equal passages give equal
chunks wherever they stand. Every distinct chunk is compared by its full text once
and so gets an identifier that is known to be unambiguous; from then on a document
is its short, ordered list of identifiers, and long texts need not move again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import checkpointed, unused_name
from tidemark.llm.skew import joined_to_groups

SHORTEST, LONGEST = 512, 4_096  # characters of a chunk

# A chunk ends behind three characters in a row with code points of the form 8n + 5;
# about one place in 500 of a text in a Latin script. Other scripts are mostly cut by
# length. Java matches a class below U+0100 by one table, and a wider one many times slower.
_ENDS = "".join(f"\\x{{{code:x}}}" for code in range(0x25, 0x100, 8))
_CHUNK = f"(?s).{{{SHORTEST},{LONGEST - 3}}}?[{_ENDS}]{{3}}|.{{1,{LONGEST}}}"


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    # A single space, the usual case, needs no replacement and is not matched.
    white = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
    return F.regexp_replace(F.coalesce(text, F.lit("")), white, " ")


def chunks(text: Column) -> Column:
    """The text in order, cut at content-defined places; an empty text has no chunk."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def ambiguous_identifiers(texts: DataFrame, identify: Callable[[Column], Column]) -> list[int]:
    """Identifiers that stand for more than one chunk text of the column ``body``.

    Equal chunks meet before and after the shuffle, so a passage in millions of
    documents costs one row per task. With 64-bit identifiers about one pair in
    2**64 clashes: a few hundred identifiers for 10**11 distinct chunks.
    """
    pieces = texts.select(F.explode(chunks(F.col("body"))).alias("chunk"))
    pieces = pieces.select(identify(F.col("chunk")).alias("id"), "chunk").distinct()
    clashes = pieces.groupBy("id").count().where("count > 1")
    return [row["id"] for row in clashes.select("id").collect()]


def exact_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    identify: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal when their :func:`normalised` forms are. ``keep_id`` is the
    smallest key of the group, and ``kept`` marks the document with that key;
    rows that repeat both key and text are one document and share its mark.
    Null and empty texts are equal. A null key comes after all others.
    """
    texts = documents.select(F.col(key).alias("doc_id"), normalised(text).alias("body"))
    ambiguous = ambiguous_identifiers(texts, identify)

    def identifier(chunk: Column) -> Column:
        if not ambiguous:
            return identify(chunk)
        clash = identify(chunk).isin(ambiguous)
        return F.struct(identify(chunk).alias("id"), F.when(clash, chunk).alias("text"))

    recipes = texts.select(
        "doc_id",
        F.transform(chunks(F.col("body")), identifier).alias("recipe"),
        F.sha2(F.col("body"), 256).alias("text_sha256"),
    )
    recipes = checkpointed(recipes)
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return joined_to_groups(recipes, groups, "recipe", "group_size", recipes.count()).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; one row for each distinct text."""
    kept = checkpointed(exact_duplicates(documents, key=key, text=text).where("kept"))
    of, digest = unused_name(documents, "kept_key"), unused_name(documents, "digest")
    of_key = kept.select(F.col("doc_id").alias(of), F.col("text_sha256").alias(digest))
    repeated = of_key.groupBy(of, digest).agg(F.count("*").alias("copies")).where("copies > 1").select(of, digest)
    same = F.col(key).eqNullSafe(F.col(of)) & (F.sha2(normalised(text), 256) == F.col(digest))
    staying = documents.join(of_key, same, "left_semi")
    if repeated.isEmpty():
        return staying
    # Only rows that stand several times in the table meet again, one per key and text.
    single = staying.join(repeated, same, "left_anti")
    several = staying.join(repeated, same, "left_semi").withColumn(digest, F.sha2(normalised(text), 256))
    return single.unionByName(several.dropDuplicates([key, digest]).drop(digest))
