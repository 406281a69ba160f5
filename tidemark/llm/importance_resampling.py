"""Draw the documents of a corpus that look most like a target collection.

Documents and targets are bags of runs of one to three words, hashed into buckets. A
document's importance weight is the sum, over its runs, of the log ratio of how often the
run's bucket occurs in the target and in the corpus. Adding Gumbel noise to the weights
and taking the highest sums draws without replacement in proportion to importance.

Corpora repeat many lines, so texts are cut at newlines and the runs of a line are counted
once for all its copies. Runs that cross a newline are counted apart.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.lineage import checkpointed

RUN_WORDS = 3
_LONG_WORD = 64  # bytes


def _crc_steps() -> np.ndarray:
    """What one more byte makes of each value of a CRC-32's lowest byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> 1) ^ np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0))
    return steps


_STEP = _crc_steps()


def _crc_shifts() -> np.ndarray:
    """For 0 to ``_LONG_WORD`` zero bytes behind a text: what becomes of each byte of its CRC-32."""
    shifts = np.empty((_LONG_WORD + 1, 4, 256), np.uint32)
    shifts[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for size in range(_LONG_WORD):
        shifts[size + 1] = _STEP[shifts[size] & 0xFF] ^ (shifts[size] >> 8)
    return shifts


_SHIFT = _crc_shifts()
_SPACE = np.uint32(zlib.crc32(b" "))


def _word_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, lower-cased, byte by byte for all words at once."""
    size = end - start
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    crcs = np.full(len(start), 0xFFFFFFFF, np.uint32)
    for k in range(min(int(size[0]), _LONG_WORD) if len(size) else 0):
        left = np.searchsorted(-size, -k)
        crcs[:left] = _STEP[(crcs[:left] ^ tokens.FOLD[data[start[:left] + k]]) & 0xFF] ^ (crcs[:left] >> 8)
    crcs = ~crcs
    for k in range(np.searchsorted(-size, -_LONG_WORD)):
        crcs[k] = zlib.crc32(tokens.FOLD[data[start[k] : start[k] + size[k]]].tobytes())
    result = np.empty_like(crcs)
    result[order] = crcs
    return result


def _behind(crcs: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The part that texts have in the CRC-32 of themselves and ``size`` more bytes."""
    size = size.copy()
    while True:
        now = np.minimum(size, _LONG_WORD)
        parts = (_SHIFT[now, k, (crcs >> np.uint32(8 * k)) & 0xFF] for k in range(4))
        crcs = next(parts) ^ next(parts) ^ next(parts) ^ next(parts)
        size -= now
        if not size.any():
            return crcs


def _runs(rows: tokens.Rows, buckets: int):
    """For one, two and three words: the first word of each run within a row, and its bucket."""
    words = rows.words
    single, size = _word_crcs(rows.data, words.start, words.end), words.end - words.start
    crcs = single
    for more in range(min(RUN_WORDS, len(single))):
        if more:
            spaced = _behind(crcs[:-1], np.ones(len(crcs) - 1, np.int64)) ^ _SPACE
            crcs = _behind(spaced, size[more:]) ^ single[more:]
        first = np.flatnonzero(words.row[: len(crcs)] == words.row[more:])
        yield more, first, (crcs[first] % np.uint32(buckets)).astype(np.int64)


def _summed(counts: np.ndarray) -> pa.RecordBatch:
    some = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many word runs of a text column fall in each bucket.

    Equal lines are brought together first, so each is cut into runs once and counts as
    often as it occurs. A second pass adds the runs that cross a newline.
    """

    def within_lines(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            copies = batch.column(1).to_numpy()
            for rows in tokens.tokenised(batch.column(0)):
                for _, first, bucket in _runs(rows, buckets):
                    times = copies[rows.first + rows.words.row[first]]
                    counts += np.bincount(bucket, times, buckets).astype(np.int64)
        yield _summed(counts)

    def across_lines(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in tokens.tokenised(batch.column(0)):
                line = np.searchsorted(np.flatnonzero(rows.data == 0x0A), rows.words.start)
                # Only words next to a newline can be in such a run.
                edge = np.flatnonzero(line[1:] != line[:-1]) + 1
                near = np.unique(edge[:, None] + np.arange(1 - RUN_WORDS, RUN_WORDS - 1)).clip(0, len(line) - 1)
                near = np.unique(near) if len(edge) else near
                kept = tokens.Words(rows.words.row[near], rows.words.start[near], rows.words.end[near], rows.words.hash[near], rows.words.stems[:, near])
                for more, first, bucket in _runs(rows._replace(words=kept), buckets):
                    together = near[first + more] - near[first] == more
                    crossing = together & (line[near[first]] != line[near[first + more]])
                    counts += np.bincount(bucket[crossing], minlength=buckets)
        yield _summed(counts)

    lines = texts.select(F.explode(F.split(text, "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("copies"))
    schema = "bucket bigint, n bigint"
    parts = lines.mapInArrow(within_lines, schema).unionByName(texts.select(text).mapInArrow(across_lines, schema))
    result = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus."""
    size = len(corpus)
    ours, theirs = float(corpus.sum() + size), float(target.sum() + size)
    ratios = ((float(t + 1) * ours) / (float(c + 1) * theirs) for c, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


class _Weighed(NamedTuple):
    words: np.ndarray
    runs: np.ndarray
    weight: np.ndarray


def importance(text: str | Column, gains: np.ndarray) -> Column:
    """Words of a text, its runs, and the sum of their gains; all 0 for null and empty texts."""

    def weigh(texts: pa.Array) -> pa.Array:
        result = _Weighed(*(np.zeros(len(texts), np.int64) for _ in range(3)))
        for rows in tokens.tokenised(texts):
            here = slice(rows.first, rows.first + rows.count)
            result.words[here] = np.diff(rows.word_borders())
            for _, first, bucket in _runs(rows, len(gains)):
                owner = rows.words.row[first]
                result.runs[here] += np.bincount(owner, minlength=rows.count)
                result.weight[here] += np.bincount(owner, gains[bucket], rows.count).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(x) for x in result], list(result._fields))

    return F.arrow_udf(weigh, "words bigint, runs bigint, weight bigint")(text)


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends only on the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resampled(
    documents: DataFrame,
    target: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 5,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """One row per document: key, number of runs, weight, score, and its rank if it is drawn.

    Of the documents with at least ``least_words`` words, ``percent`` percent with the
    highest scores are drawn, equal scores by key. Null and empty texts weigh 0 and are
    never drawn. Repeated rows count each; rows without a key share their noise.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, target_text, buckets))
    weighed = documents.select(F.col(key).alias("doc_id"), importance(text, gains).alias("w"))
    # Dealing rows by rank reads them twice, so they are weighed once and kept.
    scored = weighed.select(
        "doc_id",
        F.col("w.runs").alias("n_features"),
        F.col("w.weight").alias("weight"),
        (F.col("w.weight") + gumbel_noise("doc_id", seed)).alias("score"),
        (F.col("w.words") >= least_words).alias("able"),
    )
    scored = checkpointed(scored)
    # Rows are dealt to tasks by rank, so a rank is the rows of the tasks before plus the
    # place within the task. The copy keeps that deal.
    best_first = [F.desc("able"), F.desc("score"), F.asc("doc_id")]
    dealt = checkpointed(scored.repartitionByRange(*best_first).withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("able").alias("able_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(F.sum("able_rows").over(Window.partitionBy()) * percent / 100)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), drawn.alias("drawn"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*best_first))
    ranked = dealt.join(F.broadcast(parts), "part").withColumn("place", place)
    rank = F.when(F.col("able") & (F.col("place") <= F.col("drawn")), F.col("place")).cast("long")
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
