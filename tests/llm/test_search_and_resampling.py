"""Ranked search and importance resampling against plain versions, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import importance_resampling, lexical_search

WORDS = ["the", "of", "and", "Sea", "sea", "boat", "é", "Été", "x1", "9", "harbour", "a" * 70, "net", "tide"]


def texts(seed, count, longest=60):
    rng = random.Random(seed)
    made = [None, "", " \n ", "...", "sea", "\n\nsea\nboat\n", "tide " * 3000]
    for _ in range(count):
        words = rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=rng.randrange(longest))
        made.append("".join(w + rng.choice([" ", " ", "\n", ", ", "-"]) for w in words))
    return made + made[7:12]


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_ranking(documents, queries, top):
    bags = {k: Counter(words_of(t)) for k, t in documents if k is not None}
    n_docs = sum(1 for b in bags.values() if b)
    total = sum(sum(b.values()) for b in bags.values())
    holding = Counter(w for b in bags.values() for w in b)
    result = []
    for item, text in queries:
        scores = {}
        for key, bag in bags.items():
            if bag:
                m = 75 + 25 * sum(bag.values()) * n_docs // total
                for w in words_of(text):
                    if bag[w]:
                        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        gain = weight * (10**9 * bag[w] // (1000 * bag[w] + 12 * m))
                        scores[key] = scores.get(key, 0) + gain
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:top]
        result += [(item, rank, key, -score) for rank, (score, key) in enumerate(best, 1)]
    return sorted(result)


@pytest.mark.parametrize("postings", [50, 1 << 21])
def test_ranking_equals_a_plain_one(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", postings)
    documents = list(enumerate(texts(1, 300))) + [(None, "sea boat")]
    queries = list(enumerate(texts(2, 12, 9)))
    frame = spark.createDataFrame([(k, t, "x", 0) for k, t in documents], "doc_id long, text string, rank string, score int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.ranked_documents(frame.repartition(3), asked, top=7)
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(documents, queries, 7)


def test_queries_in_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)
    documents, queries = list(enumerate(texts(3, 40))), [(f"q{k}", t) for k, t in enumerate(texts(4, 5, 5))]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    asked = spark.createDataFrame(queries, "item_id string, text string")
    got = lexical_search.ranked_documents(frame, asked, top=3)
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(documents, queries, 3)
    assert lexical_search.ranked_documents(frame.limit(0), asked).count() == 0
    assert lexical_search.ranked_documents(frame, asked.limit(0)).count() == 0


def runs_of(text):
    words = words_of(text)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_buckets(many, buckets):
    counts = np.zeros(buckets, np.int64)
    for text in many:
        for run in runs_of(text):
            counts[zlib.crc32(run.encode()) % buckets] += 1
    return counts


def test_buckets_count_every_run_once_for_each_copy(spark):
    made = texts(5, 200)
    frame = spark.createDataFrame([(t,) for t in made], "text string").repartition(3)
    assert (importance_resampling.bucket_counts(frame, buckets=500) == plain_buckets(made, 500)).all()


def test_resampling_equals_a_plain_one(spark):
    documents, target = list(enumerate(texts(6, 250))), texts(7, 10)
    frame = spark.createDataFrame([(k, t, 1) for k, t in documents], "doc_id long, text string, weight int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_resampling.resampled(frame.repartition(4), goal, buckets=300)
    s, t = plain_buckets([d for _, d in documents], 300), plain_buckets(target, 300)
    gain = [math.floor(1000 * math.log(float((b + 1) * (s.sum() + 300)) / float((a + 1) * (t.sum() + 300)))) for a, b in zip(s, t)]
    rows = []
    for key, text in documents:
        weight = sum(gain[zlib.crc32(r.encode()) % 300] for r in runs_of(text))
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((key, len(runs_of(text)), weight, weight + noise, len(words_of(text)) >= 20))
    able = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {key: k for k, (_, key) in enumerate(able[: 5 * len(able) // 100], 1)}
    assert rank
    assert sorted(tuple(r) for r in got.collect()) == [(*r[:4], rank.get(r[0])) for r in rows]
    assert importance_resampling.resampled(frame.limit(0), goal).count() == 0
