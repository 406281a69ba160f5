"""Language of a text, words first, character n-grams for words never seen.

A known word counts by its log frequency in each language. An unseen word backs
off to its longest character n-grams that were seen, from ``LONGEST`` characters
down to one, so new words and typing errors still carry evidence.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.training import hash_share, held_out

UNKNOWN = "und"
LONGEST = 5  # characters of the longest n-grams

_GUESS_TYPE = "lang string, score double"
_LETTER = re.compile(r"[^\W\d_]")


class Model(NamedTuple):
    """Languages, and for words and n-grams of each length their sorted hashes and log frequencies."""

    languages: list[str]
    words: tuple[np.ndarray, np.ndarray]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]


def _log_frequencies(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their log frequency in each language, from (keys, counts) of each."""
    keys = np.unique(np.concatenate([found for found, _ in counts]))
    table = np.full((len(keys), len(counts)), 0.5)
    for k, (found, count) in enumerate(counts):
        table[np.searchsorted(keys, found), k] += count
    return keys, np.log(table / table.sum(0))


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the table, and the scores of those."""
    keys, scores = table
    at = np.searchsorted(keys, hashes).clip(max=max(0, len(keys) - 1))
    known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
    return known, scores[at[known]]


def _grams(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` characters within words: the word of each, and its hash."""
    length = end - start
    word = np.repeat(np.arange(len(start)), length)
    at = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length) + start[word]
    folded = tokens.FOLD[data[at]]
    letters = np.flatnonzero((folded & 0xC0) != 0x80)  # where a character of UTF-8 begins
    if len(letters) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    stops = np.append(letters, len(folded))
    first, stop = letters[: len(letters) - size + 1], stops[size:]
    inside = word[first] == word[stop - 1]
    return word[first[inside]], tokens.span_hashes(folded, first[inside], stop[inside])


def fit(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    rows_each: int = 1_000,
    longest: int = 20_000,
) -> Model:
    """Count words and n-grams in at most about ``rows_each`` documents of every language.

    The sample is drawn by a hash of the key; held-out keys, null languages and
    texts of over ``longest`` characters are left out. Without any such document
    there is no language, and every text is ``und``.
    """
    usable = documents.where(~held_out(key) & F.col(lang).isNotNull() & (F.length(text) <= longest))
    sizes = {row[lang]: row["count"] for row in usable.groupBy(lang).count().collect()}
    if not sizes:
        return Model([], (np.zeros(0, np.uint64), np.zeros((0, 0))), {})
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, rows_each / n)])
    sample = usable.where(hash_share(key) < shares[F.col(lang)]).select(lang, text).toPandas()
    languages = sorted(set(sample[lang]))
    words, grams = [], {size: [] for size in range(1, LONGEST + 1)}
    for name in languages:
        texts = pa.array(sample[text][sample[lang] == name], pa.string())
        parts = [(rows.data, rows.words) for rows in tokens.tokenised(texts)]
        words.append(np.unique(np.concatenate([w.hash for _, w in parts]), return_counts=True))
        for size, found in grams.items():
            runs = [_grams(data, w.start, w.end, size)[1] for data, w in parts]
            found.append(np.unique(np.concatenate(runs), return_counts=True))
    return Model(languages, _log_frequencies(words), {size: _log_frequencies(x) for size, x in grams.items()})


def _word_scores(rows: tokens.Rows, model: Model) -> np.ndarray:
    """Log frequency of each word in each language; unseen words take the mean of their n-grams."""
    words = rows.words
    known, found = _look_up(model.words, words.hash)
    scores = np.zeros((len(known), len(model.languages)))
    scores[known] = found
    _, first, back = np.unique(words.hash[~known], return_index=True, return_inverse=True)
    unseen = np.flatnonzero(~known)[first]
    guessed, left = np.zeros((len(unseen), len(model.languages))), np.arange(len(unseen))
    for size in range(LONGEST, 0, -1):
        word, hashes = _grams(rows.data, words.start[unseen[left]], words.end[unseen[left]], size)
        seen, found = _look_up(model.grams[size], hashes)
        count = np.bincount(word[seen], minlength=len(left))
        total = np.stack([np.bincount(word[seen], x, len(left)) for x in found.T], axis=1)
        guessed[left] = total / np.maximum(count, 1)[:, None]
        left = left[count == 0]
        if not len(left):
            break
    scores[~known] = guessed[back]
    return scores


def guess(text: str | Column, model: Model) -> Column:
    """The likeliest learned language of a text and its share of the probability.

    Null texts and texts without a letter are ``und`` with score 0. Each word
    counts once per occurrence; the probability is that of a typical word times
    the square root of their number, which keeps long texts from always scoring 1.
    Ties go to the language that sorts first.
    """

    def languages(texts: pa.Array) -> pa.Array:
        names: list[str] = [UNKNOWN] * len(texts)
        scores = np.zeros(len(texts))
        for rows in tokens.tokenised(texts) if model.languages else ():
            words = rows.words
            per_word = _word_scores(rows, model)
            count = np.bincount(words.row, minlength=rows.count)
            total = np.stack([np.bincount(words.row, x, rows.count) for x in per_word.T], axis=1)
            evidence = total / np.sqrt(np.maximum(count, 1))[:, None]
            evidence = np.exp(evidence - evidence.max(1, keepdims=True))
            best = evidence.argmax(1)
            for k in np.flatnonzero(count):
                if _LETTER.search(texts[rows.first + int(k)].as_py()):
                    names[rows.first + k] = model.languages[best[k]]
                    scores[rows.first + k] = 1 / evidence[k].sum()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return F.arrow_udf(languages, _GUESS_TYPE)(text)
