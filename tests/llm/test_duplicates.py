"""Exact and near duplicates against brute force, on texts made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import components, exact_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, kept string, band int"  # the last two clash with names used inside


def frame(spark, rows):
    return spark.createDataFrame([(key, text, "x", 1) for key, text in rows], SCHEMA)


def sentence(rng, words):
    return " ".join(rng.choice("abcdefghij") * rng.randint(1, 3) + rng.choice("klmnop") for _ in range(words))


@pytest.mark.parametrize("identify", [F.xxhash64, lambda chunk: F.pmod(F.xxhash64(chunk), F.lit(3))])
def test_exact_duplicates_equal_a_comparison_of_whole_texts(spark, identify):
    """Also with identifiers that nearly always clash."""
    rng = random.Random(1)
    long = [sentence(rng, 4000) for _ in range(3)]
    texts = [None, "", " ", "\t\n ", "a b", "a  b", "a b", "A b", *long, long[0] + " x", long[1].replace(" ", "\r\n"), long[2][:-1]]
    rows = [(k, text) for k, text in enumerate(texts * 2)] + [(0, None), (None, "a b"), (None, "alone")]
    groups = defaultdict(list)
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    for key, text in rows:
        groups[plain(text)].append(key)
    expected = []
    for key, text in rows:
        group = groups[plain(text)]
        keep = min((x for x in group if x is not None), default=None)
        expected.append((key, keep, len(group), key == keep, hashlib.sha256(plain(text).encode()).hexdigest()))
    found = exact_duplicates.exact_duplicates(frame(spark, rows), identify=identify)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_chunks_rebuild_the_text_and_follow_its_content(spark):
    rng = random.Random(2)
    text = sentence(rng, 20_000)
    rows = frame(spark, [(0, text), (1, "new start " + text), (2, "")])
    cut = {r[0]: r[1] for r in rows.select("doc_id", exact_duplicates.chunks(F.col("text"))).collect()}
    assert "".join(cut[0]) == text and cut[2] == []
    assert len(set(cut[0]) & set(cut[1])) > 0.5 * len(cut[0])


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "same"), (1, "same"), (2, "same"), (3, "other"), (3, "third"), (None, "fourth")]
    kept = exact_duplicates.without_exact_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "kept", "band"]
    assert sorted(r["text"] for r in kept.collect()) == ["fourth", "other", "same", "third"]


def test_empty_tables(spark):
    assert exact_duplicates.exact_duplicates(frame(spark, [])).count() == 0
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def shingles(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_near_duplicates_find_edited_copies_and_leave_others_alone(spark):
    rng = random.Random(3)
    rows = []
    for base in range(12):
        words = sentence(rng, 150).split()
        for copy in range(1 if base < 6 else 5):
            edited = list(words)
            for _ in range(min(copy, 2)):
                edited[rng.randrange(len(edited))] = "changed"
            rows.append((len(rows), ("" if copy % 2 else "  ") + " ".join(edited).upper()))
    rows += [(100, None), (101, ""), (102, "two words"), (103, "two Words!"), (None, rows[0][1])]
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    group = {r["doc_id"]: r["keep_id"] for r in found if r["doc_id"] is not None}
    texts = {key: shingles(text) for key, text in rows if key is not None}
    for a in texts:
        for b in texts:
            alike = len(texts[a] & texts[b]) / len(texts[a] | texts[b])
            if alike >= 0.85:
                assert group[a] == group[b], (a, b, alike)
            elif alike < 0.2:
                assert group[a] != group[b], (a, b, alike)
    assert group[100] == group[101] and group[102] == group[103] == 102
    for row in found:
        assert row["kept"] == (row["doc_id"] == row["keep_id"])


def test_groups_follow_long_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(500, k) for k in range(501, 560)] + [(3, 501)]
    found = components.groups(spark.createDataFrame([*chain, *star, (9, 9)], "a long, b long")).collect()
    labels = {r["node"]: r["label"] for r in found}
    assert {labels[k] for k in range(100, 141)} == {100}
    assert {labels[k] for k in (3, *range(500, 560))} == {3}
    assert len(found) == len(labels)


def weighted_sets(rng, count):
    """Sets of three families, with members at all distances from each other."""
    sets = []
    for k in range(count):
        base = {1000 * (k % 3) + run: rng.choice([1.0, 1.0, 1.25, 0.5]) for run in range(rng.randint(8, 12))}
        sets.append(base | {rng.randrange(10**6): 1.0 for _ in range(rng.randint(0, 3))})
    return sets


def similarity(one, two):
    smaller = sum(min(one.get(run, 0), two.get(run, 0)) for run in one | two)
    return smaller / (sum(one.values()) + sum(two.values()) - smaller)


def test_similarities_of_a_block_equal_those_of_single_pairs():
    sets = weighted_sets(random.Random(4), 40)
    owner, runs, weights = zip(*((k, run, weight) for k, one in enumerate(sets) for run, weight in one.items()))
    found = near_duplicates._similarities(np.array(owner), np.array(runs), np.array(weights), len(sets))
    assert found == pytest.approx(np.array([[similarity(a, b) for b in sets] for a in sets]))


@pytest.mark.parametrize("block", [3, 512])
def test_blocks_lose_no_link(spark, monkeypatch, block):
    """Labels larger than a block, and texts without one, join as all pairs would."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    sets = weighted_sets(random.Random(5), 45)
    label = [k % 3 if k % 2 and k % 3 < 2 else k for k in range(len(sets))]
    label[:2] = [0, 1]
    rows = [(7, k, label[k], float(len(one))) for k, one in enumerate(sets)]
    placed = spark.createDataFrame(rows, "band long, node long, label long, weight double")
    kept = [(k, (sorted(one), [one[run] for run in sorted(one)])) for k, one in enumerate(sets)]
    kept = spark.createDataFrame(kept, "node long, set struct<runs: array<bigint>, weights: array<float>>")
    links = [tuple(r) for r in near_duplicates._compared_in_blocks(placed, kept, 0.7).collect()]

    def joined(pairs):
        group = list(range(len(sets)))
        for a, b in [*pairs, *enumerate(label)]:
            group = [group[a] if x == group[b] else x for x in group]
        return [group.index(x) for x in group]

    every = [(a, b) for a in range(len(sets)) for b in range(a) if similarity(sets[a], sets[b]) >= 0.7]
    assert joined(links) == joined(every) != joined([])


def test_similar_texts_share_two_bands(spark):
    rng = random.Random(19)
    rows = []
    for k in range(2_000):
        words = [str(rng.randrange(10**9)) for _ in range(221)]
        # 175 of 217 runs of five words are in both texts: a similarity of 0.806.
        rows.append((k, " ".join(words[:200]), " ".join(words[21:])))
    pairs = spark.createDataFrame(rows, "pair long, one string, two string").repartition(8)
    one, two = (near_duplicates.sketch(name, {})["bands"] for name in ("one", "two"))
    shared = pairs.select(one.alias("one"), two.alias("two")).select(F.size(F.array_intersect("one", "two")).alias("n"))
    assert shared.where("n < 2").count() <= 8
    keys = (near_duplicates.long_keys(near_duplicates.weighted_set(name, {})) for name in ("one", "two"))
    together = pairs.select(F.arrays_overlap(*keys).alias("met"))
    assert together.where("not met").count() <= 8


@pytest.mark.parametrize("partitions", [1, 60])
def test_common_runs_are_counted_over_all_documents(spark, partitions):
    """However the documents are dealt; rare runs weigh 1 and are not listed."""
    rng = random.Random(6)
    texts = [sentence(rng, 12) + (" so say we all here" if k % 4 == 0 else "") for k in range(400)] + [None, ""]
    counts = defaultdict(int)
    for text in texts:
        for run in set(near_duplicates.tokens.shingle_hashes(near_duplicates.tokens.word_hashes(text or ""), 5).tolist()):
            counts[run] += 1
    expected = {run for run, n in counts.items() if n >= 0.05 * len(texts)}
    found = near_duplicates.common_runs(frame(spark, list(enumerate(texts))).repartition(partitions), share=0.05)
    assert found.keys() == expected and len(expected) == 1
    assert all(0.9 <= weight < 1 for weight in found.values())


def test_crowded_bands_lose_no_copy(spark, monkeypatch):
    """A passage that all texts share fills their bands; edited copies are still found, and only they."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    rng = random.Random(7)
    passage, rows = sentence(rng, 90), []
    for k in range(60):
        own = sentence(rng, 70)
        rows += [(2 * k, f"{passage} {own}"), (2 * k + 1, f"{passage} {own} more")]
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {key: key - key % 2 for key, _ in rows}


def test_grouping_frees_the_files_of_each_round(spark, monkeypatch):
    freed, given = [], components.free_unused_files
    monkeypatch.setattr(components, "free_unused_files", lambda session: freed.append(session) or given(session))
    links = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    assert {r["label"] for r in components.groups(links).collect()} == {0}
    assert len(freed) >= 2
