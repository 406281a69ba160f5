"""Bounded labelled samples for the classifiers that are trained here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = 1_000_000


def hash_share(key: str) -> F.Column:
    """A number in [0, 1) that depends only on the value of ``key``."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_SPREAD)) / F.lit(float(_SPREAD))


def held_out(key: str) -> F.Column:
    """True for the third of the keys that no classifier may learn labels from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    rows: int = 6_000,
    longest: int | None = 20_000,
) -> DataFrame:
    """``key``, ``text`` and ``label`` of about ``rows`` labelled documents to learn from.

    The sample is drawn by a hash of the key, so reruns see the same rows.
    Held-out keys, null labels, null texts and texts of over ``longest``
    characters (None: any length) are left out; a key with several labels keeps the largest.
    ``rows`` bounds the broadcast side of the join.
    """
    usable = labels.where(~held_out(key) & F.col(label).isNotNull() & F.col(key).isNotNull())
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(hash_share(key) < share).groupBy(key).agg(F.max(label).alias(label))
    short = F.col(text).isNotNull() if longest is None else F.length(F.col(text)) <= longest
    return documents.select(key, text).where(short).join(F.broadcast(chosen), key)
