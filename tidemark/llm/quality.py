"""Document quality from raw bytes, by a small convolutional network in numpy.

A document is cut into overlapping chunks that cover it to the last byte. Learned
filters slide over the bytes of a chunk; each keeps its strongest response there
(max pooling). The chunk's responses give a chunk score, and the mean score of all
chunks gives the document's probability. No tokens and no language are needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.training import labelled_sample

WIDTH = 6  # bytes that a filter sees
STRIDE = 2  # bytes between two places of a filter
CHUNK = 128  # bytes of a chunk
STEP = 96  # bytes between two chunks
_PLACES = np.arange(0, CHUNK - WIDTH + 1, STRIDE)
_BLOCK = 2_048  # chunks that are scored at once


class Model(NamedTuple):
    """Byte vectors, filters with their biases, and the weights of the pooled responses."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _places(border: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each chunk starts, and the row that it belongs to; an empty row has none."""
    sizes = np.diff(border)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - CHUNK) // STEP)), 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return border[row] + STEP * within, row


def _read(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Bytes of the chunks at ``start``, with zeros from ``end`` on."""
    at = start[:, None] + np.arange(CHUNK)
    inside = at < end[:, None]
    return np.where(inside, data[np.where(inside, at, 0)], 0)


def _pooled(model: Model, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strongest response of each filter in each chunk, its place, and what the filters saw."""
    seen = chunks[:, _PLACES[:, None] + np.arange(WIDTH)]
    seen = model.embedding[seen].reshape(len(chunks), len(_PLACES), -1)
    response = seen @ model.filters + model.filter_bias
    return np.maximum(0, response.max(1)), response.argmax(1), seen


def _start(rng: np.random.Generator, filters: int, dimensions: int) -> Model:
    width = WIDTH * dimensions
    parts = (
        rng.normal(0, 1, (256, dimensions)),
        rng.normal(0, width**-0.5, (width, filters)),
        np.zeros(filters),
        rng.normal(0, filters**-0.5, filters),
        np.zeros(1),
    )
    return Model(*(x.astype(np.float32) for x in parts))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    fit_rows: int = 3_000,
    filters: int = 16,
    dimensions: int = 8,
    passes: int = 6,
    batch: int = 32,
    chunks_each: int = 16,
    seed: int = 7,
) -> Model:
    """Train on at most about ``fit_rows`` labelled documents.

    Each pass draws up to ``chunks_each`` chunks of a document; scoring uses all
    of them. Rare labels weigh more, so that both kinds count alike in the first
    half of training; the second half learns their true share.
    """
    sample = labelled_sample(documents, labels, label, rows=fit_rows).toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    truth = sample[label].to_numpy().astype(np.float32)
    rng = np.random.default_rng(seed)
    model = _start(rng, filters, dimensions)
    if not 0 < truth.sum() < len(truth):
        model.output[:] = 0
        model.bias[:] = 8.0 if truth.sum() else -8.0
        return model
    data, border = tokens.column_bytes(pa.array(sample["text"], pa.large_string()))
    places, owner = _places(border)
    of = np.searchsorted(owner, np.arange(len(truth) + 1))
    positive = truth.mean()
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in model]
    step, total = 0, passes * -(-len(truth) // batch)
    for _ in range(passes):
        order = rng.permutation(len(truth))
        for lot in range(0, len(order), batch):
            chosen = [i for i in order[lot : lot + batch] if of[i] < of[i + 1]]
            if not chosen:
                continue
            picks = [rng.permutation(np.arange(of[i], of[i + 1]))[:chunks_each] for i in chosen]
            row = np.repeat(np.arange(len(chosen)), [len(x) for x in picks])
            picks = np.concatenate(picks)
            chunks = _read(data, places[picks], border[owner[picks] + 1])
            want = truth[chosen]
            weight = np.where(want > 0, 0.5 / positive, 0.5 / (1 - positive)) if 2 * step < total else 1.0
            step += 1
            slopes = _slopes(model, chunks, row, want, weight)
            pace = 0.01 * (1 - 0.9 * step / total)
            for value, slope, (mean, square) in zip(model, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def _slopes(model: Model, chunks: np.ndarray, row: np.ndarray, want: np.ndarray, weight) -> list[np.ndarray]:
    """Slope of the log loss for each part of the model."""
    pooled, place, seen = _pooled(model, chunks)
    share = 1 / np.bincount(row)[row]
    logit = np.bincount(row, (pooled @ model.output) * share) + model.bias
    error = weight * (1 / (1 + np.exp(-logit)) - want) / len(want)
    by_chunk = (error[row] * share).astype(np.float32)
    into = by_chunk[:, None] * model.output * (pooled > 0)
    filters, embedding = np.zeros_like(model.filters), np.zeros_like(model.embedding)
    everyone = np.arange(len(chunks))
    for f in range(len(model.output)):
        filters[:, f] = into[:, f] @ seen[everyone, place[:, f]]
        letters = chunks[everyone[:, None], _PLACES[place[:, f]][:, None] + np.arange(WIDTH)]
        slope = into[:, f][:, None, None] * model.filters[:, f].reshape(1, WIDTH, -1)
        np.add.at(embedding, letters.ravel(), slope.reshape(-1, slope.shape[-1]))
    return [embedding, filters, into.sum(0), by_chunk @ pooled, np.array([error.sum()])]


def score(text: str | Column, model: Model) -> Column:
    """Probability that a text is of good quality; null and empty texts score 0."""

    def quality(texts: pa.Array) -> pa.Array:
        data, border = tokens.column_bytes(texts)
        places, row = _places(border)
        total = np.zeros(len(texts))
        for lot in range(0, len(places), _BLOCK):
            owner = row[lot : lot + _BLOCK]
            chunks = _read(data, places[lot : lot + _BLOCK], border[owner + 1])
            total += np.bincount(owner, _pooled(model, chunks)[0] @ model.output, len(texts))
        count = np.bincount(row, minlength=len(texts))
        logit = total / np.maximum(count, 1) + model.bias
        scores = np.where(count > 0, 1 / (1 + np.exp(-logit.clip(-30, 30))), 0.0)
        return pa.array(scores)

    return F.arrow_udf(quality, "double")(text)
