"""Benchmark passages inside training documents, found despite small edits.

Texts are compared as sequences of words. A random walk copies a window of words into
a longer sequence and moves on or stays by coin tosses that depend only on the place
and the word (the CGK embedding). Two windows within a small edit distance then
agree at many places, so that a few sampled places serve as a hash key: repeated often
enough, the keys of a copied passage and of its benchmark item meet. Every meeting is
verified by the exact edit distance.

Windows that cannot be close to any item never enter the walk: an edit destroys at
most two pairs of neighbouring words, so a window must hold most pairs of an item.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemark.llm import tokens

_PAIR_SLOTS = 1 << 22
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS = 4_096  # windows that walk at once
_MATCH_TYPE = "array<struct<item: int, start: int, end: int, distance: int>>"


class Sampling(NamedTuple):
    """Coins and sampled steps of every repetition: arrays of (step, repetition)."""

    coins: np.ndarray
    taken: np.ndarray


class SizeClass(NamedTuple):
    """Items of similar length: limits for windows, and sorted keys with the item of each.

    Of a run of known word pairs, every ``stride``-th opens a window.
    """

    longest: int
    stride: int
    most_edits: int
    least_pairs: int
    sampling: Sampling
    keys: np.ndarray
    items: np.ndarray


class Index(NamedTuple):
    """Searchable benchmark items, as arrays of word hashes."""

    words: list[np.ndarray]
    edits: list[int]
    pairs: np.ndarray
    classes: list[SizeClass]


def _sampling(shortest: int, repetitions: int, samples: int) -> Sampling:
    """Draw places of the walk that stay within the shortest item of a class."""
    steps = max(1, int(1.6 * shortest))
    rng = np.random.default_rng(shortest)
    taken = rng.random((steps, repetitions)).argsort(0) < min(samples, steps)
    return Sampling(rng.integers(0, 1 << 63, (steps, repetitions), np.uint64), taken)


def _keys(words: np.ndarray, starts: np.ndarray, sampling: Sampling) -> np.ndarray:
    """Hash keys (repetition, window): the words at the sampled places of each walk.

    Before each step of the walk, a coin that depends on the step and on the
    word at hand says whether to move on to the next word.
    """
    repetitions = sampling.coins.shape[1]
    place = np.tile(starts, (repetitions, 1))
    key = np.tile(np.arange(1, repetitions + 1, dtype=np.uint64)[:, None], (1, len(starts)))
    for coin, taken in zip(sampling.coins, sampling.taken, strict=True):
        word = words[place]
        key[taken] = tokens.mix(key[taken] ^ word[taken])
        place += ((word ^ coin[:, None]) * _ODD >> np.uint64(63)).astype(np.int64)
        np.minimum(place, len(words) - 1, out=place)
    return key


def _pairs(words: np.ndarray) -> np.ndarray:
    return (tokens.shingle_hashes(words, 2) % np.uint64(_PAIR_SLOTS)).astype(np.int64)


def index_items(texts: list[str], *, similarity: float = 0.8, repetitions: int = 48, samples: int = 3) -> Index:
    """Prepare benchmark texts; items without a word are never found."""
    words = [tokens.word_hashes(text or "") for text in texts]
    edits = [int((1 - similarity) * len(x) + 1e-9) for x in words]
    pairs, classes = np.zeros(_PAIR_SLOTS, bool), []
    for item in words:
        pairs[_pairs(item)] = True
    order = sorted((len(x), k) for k, x in enumerate(words) if len(x))
    while order:
        shortest = order[0][0]
        members = [k for n, k in order if n <= 1.2 * shortest]
        order = order[len(members) :]
        sampling = _sampling(shortest, repetitions, samples)
        keys = np.concatenate([_keys(words[k], np.zeros(1, np.int64), sampling)[:, 0] for k in members])
        items = np.repeat(members, repetitions)
        by_key = keys.argsort(kind="stable")
        # Pairs of neighbouring words that every item keeps after the edits it may have.
        least = max(0, min(len(words[k]) - 1 - 2 * edits[k] for k in members))
        most = max(edits[k] for k in members)
        # Windows are off by no more words than every item may have edits, so none if it may have none.
        stride = 1 + min(3, *(edits[k] for k in members))
        classes.append(SizeClass(len(words[members[-1]]), stride, most, least, sampling, keys[by_key], items[by_key]))
    return Index(words, edits, pairs, classes)


def _candidates(words: np.ndarray, row: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Starts and items of windows that share a key with an item, in order of items and starts."""
    hits = np.zeros(len(words), np.int64)
    hits[:-1] = index.pairs[_pairs(words)] & (row[1:] == row[:-1])
    total = np.concatenate([[0], np.cumsum(hits)])
    everywhere = np.arange(len(words))
    # A run of known pairs starts where a passage does, or any number of words before.
    opens = everywhere - np.maximum.accumulate(np.where(hits == 0, everywhere, -1)) - 1
    found = [np.zeros(0, np.int64)]
    for size in index.classes:
        until = np.minimum(everywhere + size.longest + size.most_edits, len(words))
        if size.least_pairs:
            windows = np.flatnonzero((hits > 0) & (opens % size.stride == 0) & (total[until] - total[everywhere] >= size.least_pairs))
        else:
            windows = np.flatnonzero(np.isin(words, np.concatenate([index.words[k] for k in set(size.items)])))
        for lot in range(0, len(windows), _WINDOWS):
            starts = windows[lot : lot + _WINDOWS]
            keys = _keys(words, starts, size.sampling)
            first, last = (np.searchsorted(size.keys, keys, side) for side in ("left", "right"))
            _, window = np.nonzero(last > first)
            first, last = first[last > first], last[last > first]
            count = last - first
            at = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found.append(np.unique(size.items[at] * len(words) + np.repeat(starts[window], count)))
    item, start = np.divmod(np.concatenate(found), len(words))
    return start, item


def closest_part(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Smallest edit distance between ``item`` and any run of words of ``text``, and that run.

    Of equally close runs, the one that ends first wins.
    """
    columns = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), columns.copy()
    for word in item:
        replaced = cost[:-1] + (text != word)
        dropped = cost + 1
        best, origin = dropped.copy(), begin.copy()
        better = replaced < dropped[1:]
        best[1:][better], origin[1:][better] = replaced[better], begin[:-1][better]
        # Words added from the left: the least of best[j] + (k - j) over j <= k.
        level = best - columns
        least = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == least, columns, 0))
        cost, begin = least + columns, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def passages(text: str | Column, index: Index) -> Column:
    """Benchmark items whose words stand in a text within the allowed share of edits.

    One entry for each item found, with its best place (words from 0, end
    exclusive) and its edit distance in words. Null and empty texts have none.
    """

    def matches(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for rows in tokens.tokenised(texts):
            words, row = rows.words.hash, rows.words.row
            if len(words) < 1:
                continue
            border = rows.word_borders()
            best: dict[tuple[int, int], dict] = {}
            checked: dict[tuple[int, int], int] = {}
            for start, item in zip(*_candidates(words, row, index), strict=True):
                wanted, edits, owner = index.words[item], index.edits[item], row[start]
                # Windows next to each other see the same run; one look covers them all.
                if start < checked.get((owner, item), 0):
                    continue
                # A passage may begin earlier by its edits and by the distance between windows.
                low = max(border[owner], start - 2 * edits)
                high = min(border[owner + 1], start + len(wanted) + 3 * edits + 1)
                checked[owner, item] = start + edits + 1
                if np.isin(wanted, words[low:high]).sum() < len(wanted) - edits:
                    continue
                distance, begin, end = closest_part(wanted, words[low:high])
                known = best.get((owner, item))
                if distance <= edits and (known is None or distance < known["distance"]):
                    at = low - border[owner]
                    best[owner, item] = {"item": item, "start": at + begin, "end": at + end, "distance": distance}
            for (owner, _), match in sorted(best.items()):
                found[rows.first + owner].append(match)
        names = ("item", "start", "end", "distance")
        return pa.array(found, pa.list_(pa.struct([(name, pa.int32()) for name in names])))

    return F.arrow_udf(matches, _MATCH_TYPE)(text)


def _blocks(benchmark: DataFrame, key: str, text: str, size: int) -> Iterator[list[Row]]:
    """Benchmark items with a text, ``size`` at a time."""
    items = benchmark.where(F.col(text).isNotNull()).select(key, text).toLocalIterator()
    while part := list(islice(items, size)):
        yield part


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    similarity: float = 0.8,
    block: int = 20_000,
) -> DataFrame:
    """One row for each document and each benchmark item that it contains.

    ``similarity`` is one minus the edit distance in words over the item's words.
    Benchmarks of more than ``block`` items are searched block by block, each in
    one pass over the documents. Documents are read in place and never shuffled.
    A null item text is never found, and an empty benchmark finds nothing.
    """
    schema = f"{key} {documents.schema[key].dataType.simpleString()}, {item_key} {benchmark.schema[item_key].dataType.simpleString()}"
    schema += ", start_word int, end_word int, edits int, similarity double"
    result = documents.sparkSession.createDataFrame([], schema)
    for part in _blocks(benchmark, item_key, item_text, block):
        index = index_items([x[1] for x in part], similarity=similarity)
        keys, words = F.array(*[F.lit(x[0]) for x in part]), F.array(*[F.lit(len(x)) for x in index.words])
        found = documents.select(F.col(key), F.explode(passages(text, index)).alias("found")).select(
            key,
            keys[F.col("found.item")].alias(item_key),
            F.col("found.start").alias("start_word"),
            F.col("found.end").alias("end_word"),
            F.col("found.distance").alias("edits"),
            (1 - F.col("found.distance") / words[F.col("found.item")]).alias("similarity"),
        )
        result = result.unionByName(found)
    return result


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item_text: str = "text", block: int = 20_000
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for part in _blocks(benchmark, item_text, item_text, block):
        index = index_items([x[1] for x in part])
        documents = documents.where(F.size(passages(text, index)) == 0)
    return documents
