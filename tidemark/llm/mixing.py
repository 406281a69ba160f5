"""Training mixes: how many words each source and each document contribute.

Sources share a budget by weight. A source whose target exceeds its size is read
whole as often as it fits (complete epochs); the rest of its target is a weighted
random sample without replacement: every document draws an exponential key scaled
by its quality weight, and the smallest keys fill the budget (Efraimidis-Spirakis).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.lineage import checkpointed


def word_count(text: str | Column) -> Column:
    """Number of runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most_epochs: float = 2
) -> DataFrame:
    """Target words of each source, from ``sizes`` (source, source_size; one row each).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words. No target exceeds ``most_epochs`` times its
    source; what is above is shared again by weight among the others. All
    sources meet in one window, which has one short row for each of them.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", turn).withColumn("cap", most_epochs * F.col("source_size"))
    # Sources reach their cap in order of cap per weight. The common level is what is
    # left of the budget per weight left, at the first source that does not reach its cap.
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    whole = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0.0)
    level = (
        F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), zero)
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.first(fits, ignorenulls=True).over(whole))
        .select(
            "source",
            "source_size",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def mix(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: DataFrame | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    most_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken.

    ``quality`` (``key``, ``weight``) scales a document's chance in the fractional
    epoch; weights must be positive, and a missing one counts as 1. The document
    at the edge of the budget gives only its first words, so a source's taken
    words equal its target to the word. Keys depend on the seed and on
    the document's key, so reruns agree; rows with the same key are taken in
    order of size. Empty texts have size 0 and take nothing.
    """
    sized = documents.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"))
    if quality is not None:
        known = quality.where("weight > 0").groupBy(F.col(key).alias("doc_id")).agg(F.max("weight").alias("weight"))
        sized = sized.join(known, "doc_id", "left")
    else:
        sized = sized.withColumn("weight", F.lit(1.0))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    uniform = (F.shiftrightunsigned(draw, 11) + F.lit(1)) / F.lit(float(2**53 + 1))
    sized = sized.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    sized = checkpointed(sized.withColumn("draw", -F.log(uniform) / F.col("weight")))

    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows"), F.min("weight").alias("least")
    )
    targets = source_targets(totals.select("source", "source_size"), weights, total_share, most_epochs)
    targets = targets.withColumnRenamed("source", "of")
    sources = checkpointed(totals.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("of"))).drop("of"))

    # A source is put in order in about sqrt(rows) ranges of keys: words before a range
    # are summed over ranges, words before a document within its range. Both stay small.
    named = sources.withColumnRenamed("source", "of")
    placed = sized.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    share = 1 - F.exp(-F.col("draw") * F.col("least"))
    placed = placed.withColumn("range", F.floor(share * F.ceil(F.sqrt("rows"))))
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("source").alias("of"),
        F.col("range").alias("in"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_range"),
    )
    here = F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    within = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_range") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - epochs * F.col("source_size")).cast("long") - F.col("before")
    return (
        placed.join(ranges, here)
        .withColumn("before", before)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken"),
        )
    )


def mixed_documents(documents: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that the mix takes words from, with ``size`` and ``taken`` behind their own columns.

    A document that is read more than once has ``taken`` above ``size``. Columns of
    the documents with these two names are replaced. Rows that share key and size
    take the same.
    """
    taken = mix(documents, key=key, text=text, **options).where("taken > 0")
    taken = taken.groupBy(F.col("doc_id").alias("of"), "size").agg(F.max("taken").alias("taken"))
    sized = documents.drop("taken").withColumn("size", word_count(text)).alias("d")
    same = F.col(f"d.{key}").eqNullSafe(F.col("t.of")) & (F.col("d.size") == F.col("t.size"))
    return sized.join(taken.alias("t"), same).select("d.*", "t.taken")
