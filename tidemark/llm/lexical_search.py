"""The best documents for each of many queries, ranked by the words that they share.

A word weighs more the fewer documents have it, and counts less the more often a document
repeats it and the longer the document is (BM25 in whole numbers, so that every
machine gets the same scores).

Each task indexes its documents a segment at a time and runs all queries over it. The
short word lists of a query are summed at once (term at a time) into one list of
accumulators. This list then takes part like any other in a walk over the documents
(document at a time): lists that cannot lift a document into the best ones by themselves
are only looked up for candidates of the others, and skipped otherwise. What a task found
sets the mark for its next segment. The bests of all tasks are merged last.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import tokens

SEGMENT_POSTINGS = 1 << 21  # (document, word) pairs indexed at once
SHORT_LISTS = 1 / 16  # lists are short as long as all of them hold less than this share of the documents
QUERIES_AT_ONCE = 10_000


class _Query(NamedTuple):
    """Words of a query as numbers of the vocabulary, and how often it repeats each."""

    words: np.ndarray
    repeats: np.ndarray


class _List(NamedTuple):
    """Documents in ascending order, what each gains, and the most that one gains."""

    documents: np.ndarray
    gains: np.ndarray
    most: int


class _Best(NamedTuple):
    """Keys and scores of the best documents so far."""

    keys: np.ndarray
    scores: np.ndarray

    def merged(self, keys: np.ndarray, scores: np.ndarray, top: int) -> "_Best":
        keys, scores = np.append(self.keys, keys), np.append(self.scores, scores)
        order = np.lexsort((keys, -scores))[:top]
        return _Best(keys[order], scores[order])

    def mark(self, top: int) -> int:
        """The least score that still gets in."""
        return int(self.scores[-1]) if len(self.scores) == top else 1


def _postings(texts: pa.Array, vocabulary: np.ndarray):
    """Rows of a text column with their word counts and their (row, word, occurrences) triples."""
    for rows in tokens.tokenised(texts):
        words = rows.words
        at = np.searchsorted(vocabulary, words.hash).clip(max=len(vocabulary) - 1)
        known = vocabulary[at] == words.hash
        pairs, times = np.unique(words.row[known] * len(vocabulary) + at[known], return_counts=True)
        yield rows.first, np.diff(rows.word_borders()), pairs // len(vocabulary), pairs % len(vocabulary), times


def _statistics(documents: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, their words in all, and the number of documents with each word."""
    size = len(vocabulary)

    def count(batches):
        found = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, lengths, _, words, _ in _postings(batch.column(0), vocabulary):
                found[:size] += np.bincount(words, minlength=size)
                found[size:] += np.count_nonzero(lengths), lengths.sum()
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["word", "n"])

    counted = documents.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    total = np.zeros(size + 2, np.int64)
    for row in counted.collect():  # one row for each word of the queries
        total[row["word"]] = row["n"]
    return int(total[size]), int(total[size + 1]), total[:size]


class _Segment:
    """Word lists over some documents, with the gain of each (document, word) pair."""

    def __init__(self, keys, lengths, documents, words, times, weights, scale):
        self.keys = keys
        with_words, all_words = scale
        penalty = 75 + 25 * lengths * with_words // max(all_words, 1)
        gains = weights[words] * (1_000_000_000 * times // (1000 * times + 12 * penalty[documents]))
        order = np.lexsort((documents, words))
        self.documents, self.gains = documents[order], gains[order]
        self.border = np.searchsorted(words[order], np.arange(len(weights) + 1))

    def lists(self, query: _Query) -> list[_List]:
        """The query's lists: one of summed accumulators for all short ones, and the long ones."""
        start, end = self.border[query.words], self.border[query.words + 1]
        order = np.argsort(end - start, kind="stable")
        short = np.cumsum((end - start)[order]) <= max(SHORT_LISTS * len(self.keys), 1)
        parts = [(self.documents[start[k] : end[k]], self.gains[start[k] : end[k]] * query.repeats[k]) for k in order]
        few, many = parts[: short.sum()], parts[short.sum() :]
        if few:
            documents, at = np.unique(np.concatenate([d for d, _ in few]), return_inverse=True)
            sums = np.zeros(len(documents), np.int64)
            np.add.at(sums, at, np.concatenate([g for _, g in few]))
            many.append((documents, sums))
        return [_List(d, g, int(g.max())) for d, g in many if len(d)]

    def search(self, query: _Query, best: _Best, top: int) -> _Best:
        """``best`` after this segment's documents."""
        lists = sorted(self.lists(query), key=lambda x: x.most)
        reach = np.cumsum([x.most for x in lists])  # what a document of only the first lists can score
        low, size = 0, 1024
        while lists and low < len(self.keys):
            mark = best.mark(top)
            needed = int(np.searchsorted(reach, mark))
            if needed == len(lists):
                break
            high = low + size
            found = [(x.documents[a:b], x.gains[a:b]) for x in lists[needed:] for a, b in [np.searchsorted(x.documents, (low, high))]]
            documents, at = np.unique(np.concatenate([d for d, _ in found]), return_inverse=True)
            scores = np.zeros(len(documents), np.int64)
            np.add.at(scores, at, np.concatenate([g for _, g in found]))
            for k in range(needed - 1, -1, -1):
                hopeful = scores + reach[k] >= mark
                documents, scores = documents[hopeful], scores[hopeful]
                at = np.searchsorted(lists[k].documents, documents).clip(max=len(lists[k].documents) - 1)
                scores = scores + np.where(lists[k].documents[at] == documents, lists[k].gains[at], 0)
            good = scores >= mark
            best = best.merged(self.keys[documents[good]], scores[good], top)
            low, size = high, 2 * size
        return best


def _ranked(documents: DataFrame, queries: list, query_key: str, query_type: str, key: str, text: str, top: int) -> DataFrame:
    """Ranking for as many queries as fit in a task's memory."""
    hashes = [np.unique(tokens.word_hashes(q["text"] or ""), return_counts=True) for q in queries]
    vocabulary = np.unique(np.concatenate([h for h, _ in hashes] + [np.zeros(1, np.uint64)]))
    asked = [_Query(np.searchsorted(vocabulary, h), n) for h, n in hashes]
    names = [q["key"] for q in queries]
    with_words, all_words, holding = _statistics(documents, text, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * with_words + 2) / (2 * int(n) + 1))) for n in holding], np.int64)

    def search(batches):
        bests = [_Best(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        parts, rows, held = [], 0, 0

        def searched(bests):
            keys, lengths, owners, words, times = (np.concatenate(x) for x in zip(*parts))
            segment = _Segment(keys, lengths, owners, words, times, weights, (with_words, all_words))
            return [segment.search(query, best, top) for query, best in zip(asked, bests)]

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, lengths, owner, words, times in _postings(batch.column(1), vocabulary):
                parts.append((keys[first : first + len(lengths)], lengths, owner + rows, words, times))
                rows, held = rows + len(lengths), held + len(words)
                if held >= SEGMENT_POSTINGS:
                    bests = searched(bests)
                    parts, rows, held = [], 0, 0
        if parts:
            bests = searched(bests)
        if not bests:
            return
        number = np.repeat(np.arange(len(asked)), [len(b.keys) for b in bests])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(number),
                pa.array([names[k] for k in number], result_type),
                pa.array(np.concatenate([b.keys for b in bests])),
                pa.array(np.concatenate([b.scores for b in bests])),
            ],
            ["query", query_key, key, "score"],
        )

    result_type = pa.string() if query_type == "string" else pa.int64()
    schema = f"query bigint, `{query_key}` {query_type}, `{key}` bigint, score bigint"
    found = documents.select(F.col(key).cast("long"), text).mapInArrow(search, schema)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), key)
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select(query_key, "rank", key, "score")


def ranked_documents(
    documents: DataFrame,
    queries: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    top: int = 20,
) -> DataFrame:
    """The ``top`` documents of each query that share a word with it: query key, rank, document key, score.

    Document keys are whole numbers; equal scores rank by them, and repeated rows rank each
    by itself. Documents with a null key are left out. Queries without words, or whose words
    no document has, get no rows; queries that share a key are ranked one by one. Queries are
    handled ``QUERIES_AT_ONCE`` at a time, each time over all documents.
    """
    documents = documents.where(F.col(key).isNotNull())
    kind = "string" if queries.schema[query_key].dataType.simpleString() == "string" else "bigint"
    asked = queries.select(F.col(query_key).cast(kind).alias("key"), F.col(query_text).alias("text"))
    blocks = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    block = F.pmod(F.xxhash64("key", "text"), F.lit(blocks))
    result = None
    for k in range(blocks):
        ranked = _ranked(documents, asked.where(block == k).collect(), query_key, kind, key, text, top)
        result = ranked if result is None else result.unionByName(ranked)
    return result
