"""Toxic documents and the sentences that make them so.

Only whole documents carry labels, so sentences are learned as the instances of
a bag: each sentence gets a probability from its words, and a document is toxic
if at least one of its sentences is (noisy-or). Training pushes the blame to the
few sentences that explain the document's label, which also locates them.
Words count whole and by their first bytes, so that inflected forms share what
was learned from one of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.lineage import checkpointed
from tidemark.llm.training import labelled_sample

SCORE_TYPE = "score double, sentences array<struct<start: int, end: int, score: double>>"

_STEMS = (4, 5, 6)  # bytes

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


class Model(NamedTuple):
    """Weight of each bucket of words and stems, and the bias of every sentence."""

    weights: np.ndarray
    bias: float


def _sentences(rows: tokens.Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentence number of each word; row and first word of each sentence."""
    words = rows.words
    if not len(words.row):
        none = np.zeros(0, np.int64)
        return none, none, none
    stops = np.searchsorted(np.flatnonzero(_SENTENCE_END[rows.data]), words.start)
    fresh = np.ones(len(words.row), bool)
    fresh[1:] = (stops[1:] != stops[:-1]) | (words.row[1:] != words.row[:-1])
    first = np.flatnonzero(fresh)
    return np.cumsum(fresh) - 1, words.row[first], first


def _buckets(words: tokens.Words, buckets: int) -> np.ndarray:
    """Bucket of each word (first line) and of each of its stems."""
    return (np.vstack([words.hash, words.stems]) % np.uint64(buckets)).astype(np.int64)


def _log_clean(sentence_logit: np.ndarray) -> np.ndarray:
    """log(1 - p) of each sentence."""
    return -np.logaddexp(0, sentence_logit)


def _telling_features(sample: DataFrame, buckets: int, seen_in: int) -> np.ndarray:
    """Buckets of words and stems that toxic documents have at more than twice the rate of clean ones."""

    def count(batches):
        seen = np.zeros((2, buckets), np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) > 0
            for rows in tokens.tokenised(batch.column(0), _STEMS):
                found = np.unique(_buckets(rows.words, buckets) + rows.words.row * buckets)
                own = toxic[rows.first + found // buckets]
                for kind in (0, 1):
                    seen[kind] += np.bincount(found[own == kind] % buckets, minlength=buckets)
        some = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, seen[:, some])], ["feature", "clean", "toxic"])

    texts = sample.select("text", F.col("label").cast("int"))
    counted = texts.mapInArrow(count, "feature bigint, clean bigint, toxic bigint").groupBy("feature")
    counted = counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    size = sample.agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") <= 0).alias("clean")).first()
    telling = F.col("toxic") * F.lit(size["clean"]) > 2 * F.col("clean") * F.lit(size["toxic"])
    kept = counted.where(telling & (F.col("toxic") + F.col("clean") >= seen_in)).select("feature").collect()
    return np.sort(np.array([r["feature"] for r in kept], np.int64))


def _bags(sample: DataFrame, vocabulary: np.ndarray, buckets: int) -> pa.Table:
    """For each document its label, its features by sentence, and how many sentences have none."""

    def bags(batches):
        for batch in batches:
            lines, features, plain = [], [], []
            for rows in tokens.tokenised(batch.column(0), _STEMS):
                number, owner, first = _sentences(rows)
                at = np.searchsorted(vocabulary, found := _buckets(rows.words, buckets)).clip(max=len(vocabulary) - 1)
                known = vocabulary[at] == found
                pairs = np.unique((np.broadcast_to(number, at.shape)[known]) * len(vocabulary) + at[known])
                line, feature = pairs // len(vocabulary), pairs % len(vocabulary)
                border = np.searchsorted(owner[line], np.arange(rows.count + 1))
                sentences = np.bincount(owner, minlength=rows.count)
                for k in range(rows.count):
                    own, place = np.unique(line[border[k] : border[k + 1]], return_inverse=True)
                    lines.append(place.astype(np.int32))
                    features.append(feature[border[k] : border[k + 1]].astype(np.int32))
                    plain.append(sentences[k] - len(own))
            numbers = pa.list_(pa.int32())
            columns = [batch.column(1), pa.array(lines, numbers), pa.array(features, numbers), pa.array(plain, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "lines", "features", "plain"])

    schema = "label int, lines array<int>, features array<int>, plain bigint"
    return sample.select("text", F.col("label").cast("int")).mapInArrow(bags, schema).toArrow()


def fit(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    fit_rows: int = 6_000,
    buckets: int = 1 << 20,
    seen_in: int = 4,
    steps: int = 100,
    penalty: float = 1e-4,
) -> Model:
    """Learn word weights from at most about ``fit_rows`` labelled documents of any length.

    Only words and stems of at least ``seen_in`` sample documents whose rate among toxic
    documents is more than twice that among clean ones get a weight, and ``penalty`` (an
    L1 penalty) keeps those that explain labels. Texts are cut into features where they
    lie, and only these few features reach the driver. Without labels of both kinds
    every document scores the same.
    """
    sample = labelled_sample(documents, labels, label, rows=fit_rows, longest=None)
    sample = checkpointed(sample.select("doc_id", "text", F.col(label).alias("label")).orderBy("doc_id", "text"))
    weights = np.zeros(buckets, np.float32)
    toxic = sample.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0] or 0.0
    if not 0 < toxic < 1:
        return Model(weights, 20.0 if toxic else -20.0)
    vocabulary = _telling_features(sample, buckets, seen_in)
    if not len(vocabulary):
        return Model(weights, float(np.log(toxic / (1 - toxic))))

    bags = _bags(sample, vocabulary, buckets).combine_chunks()
    truth = (bags["label"].to_numpy() > 0).astype(float)
    plain = bags["plain"].to_numpy()
    size = pa.compute.list_value_length(bags["lines"]).to_numpy()
    column = pa.compute.list_flatten(bags["features"]).to_numpy()
    document = np.repeat(np.arange(len(truth), dtype=np.int32), size)
    place = pa.compute.list_flatten(bags["lines"]).to_numpy()
    fresh = np.append(True, (document[1:] != document[:-1]) | (place[1:] != place[:-1]))
    line, owner = np.cumsum(fresh, dtype=np.int32) - 1, document[fresh]

    weight, bias = np.zeros(len(vocabulary)), -5.0
    mean, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        logit = bias + np.bincount(line, weight[column], len(owner))
        clean = np.bincount(owner, _log_clean(logit), len(truth)) + plain * _log_clean(np.float64(bias))
        clean = np.minimum(clean, -1e-12)
        share = 1 / (1 + np.exp(-logit.clip(-30, 30)))
        # Slope of the log loss: p for clean documents, -p (1 - P) / P for toxic ones.
        odds = np.exp(clean) / -np.expm1(clean)
        part = np.where(truth > 0, -odds, 1.0) / len(truth)
        slope = share * part[owner]
        of_bias = slope.sum() + (part * plain).sum() / (1 + np.exp(-bias))
        slope = np.append(np.bincount(column, slope[line], len(vocabulary)), of_bias)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = 0.3 / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        moved = np.append(weight, bias) - rate * mean / (1 - 0.9**step)
        weight, bias = moved[:-1], float(moved[-1])
        weight = np.sign(weight) * np.maximum(0, np.abs(weight) - penalty * rate[:-1])
    weights[vocabulary] = weight
    return Model(weights, bias)


def score(text: str | Column, model: Model, sentence_threshold: float = 0.5) -> Column:
    """Toxicity of a text (0 to 1), and its sentences that reach ``sentence_threshold``.

    ``start`` and ``end`` count words of the text from 0, end exclusive. Null and
    empty texts score 0 and have no sentences.
    """

    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        found = [[] for _ in range(len(texts))]
        for rows in tokens.tokenised(texts, _STEMS):
            _, owner, first = _sentences(rows)
            if not len(first):
                continue
            weight = model.weights[_buckets(rows.words, len(model.weights))].sum(0)
            logit = model.bias + np.add.reduceat(weight, first, dtype=float)
            clean = np.bincount(owner, _log_clean(logit), rows.count)
            scores[rows.first : rows.first + rows.count] = -np.expm1(clean)
            begin, end = rows.word_borders(), np.append(first[1:], len(weight))
            chance = 1 / (1 + np.exp(-logit.clip(-30, 30)))
            for k in np.flatnonzero(chance >= sentence_threshold):
                base = begin[owner[k]]
                span = {"start": first[k] - base, "end": end[k] - base, "score": chance[k]}
                found[rows.first + owner[k]].append(span)
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(found, spans)], ["score", "sentences"])

    return F.arrow_udf(toxicity, SCORE_TYPE)(text)
