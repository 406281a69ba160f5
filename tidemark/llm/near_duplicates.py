"""Groups of documents whose texts are nearly the same.

A text is the weighted set of its runs of five words (TF-IDF): a run weighs more if it
is repeated, by the logarithm of its count, and less if many documents have it. Improved
consistent weighted sampling draws the same run from two texts with a probability
equal to their weighted Jaccard similarity. Several draws make a band; texts that
share a band are compared by their full weighted sets, and links join into groups.

Big groups stay cheap. Texts with equal sets are one class from the start. Members of a
band are first compared with one member only. Those of groups that the band has not
joined yet then meet in blocks, so that no pair within a group is spelled out. They meet
by longer keys, which similar texts share and those with a mere common passage seldom do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.components import groups
from tidemark.llm.lineage import checkpointed, free_unused_files, unused_name

WORDS = 5
BANDS = 24
LONG_KEYS, LONG_KEY_DRAWS = 40, 6  # keys of the last comparison, and draws that each one takes
BLOCK_TEXTS, BLOCK_RUNS = 512, 1 << 18  # texts, and runs of them, in a block
_POINTS = 1 << 16  # tabulated draws of the sampling scheme
_COLUMNS = 4096  # runs compared at once

_RUN_BUCKETS = 1 << 18  # counters that tell where common runs can be
_SKETCH_TYPE = "digest binary, weight double, bands array<bigint>"


def _text_sets(column: pa.Array, common: dict[int, float]):
    """For rows of a column: run hashes, weights, and the borders of rows among them.

    A text of fewer than five words is one run of all its words.
    """
    keys = np.array(sorted(common), np.uint64)
    factors = np.array([common[int(k)] for k in keys])
    for rows in tokens.tokenised(column):
        hashes, border = rows.words.hash, rows.word_borders()
        runs = tokens.shingle_hashes(hashes, WORDS)
        row = rows.words.row
        whole = row[: len(runs)] == row[WORDS - 1 :] if len(runs) else np.zeros(0, bool)
        runs, owner = runs[whole], row[: len(whole)][whole]
        short = np.flatnonzero((np.diff(border) > 0) & (np.diff(border) < WORDS))
        if len(short):
            extra = [int(tokens.mix(np.cumsum(hashes[border[k] : border[k + 1]] * _ODDS[: border[k + 1] - border[k]]))[-1]) for k in short]
            runs, owner = np.append(runs, np.array(extra, np.uint64)), np.append(owner, short)
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        fresh = np.ones(len(runs), bool)
        fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(fresh)
        weights = 1 + np.log10(np.diff(np.append(first, len(runs))))
        runs, owner = runs[first], owner[first]
        if len(keys):
            at = np.searchsorted(keys, runs).clip(max=len(keys) - 1)
            weights *= np.where(keys[at] == runs, factors[at], 1.0)
        yield rows, runs, weights, np.searchsorted(owner, np.arange(rows.count + 1))


_ODDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def common_runs(
    documents: DataFrame, text: str = "text", *, share: float = 0.01, discount: float = 0.1
) -> dict[int, float]:
    """Weights of the runs that occur in at least ``share`` of the documents.

    All other runs weigh 1. A common run weighs less the more documents have it
    (inverse document frequency), down to ``1 - discount`` if all do. Runs are first
    counted by bucket, then one by one in the buckets that are full enough to hold a common
    one. There are at most (runs per document) / ``share`` such buckets and common runs,
    however many documents there are, and only these reach the driver.
    """

    def by_bucket(batches):
        count = np.zeros(_RUN_BUCKETS, np.int64)
        for batch in batches:
            for _, runs, _, _ in _text_sets(batch.column(0), {}):
                count += np.bincount((runs % np.uint64(_RUN_BUCKETS)).astype(np.int64), minlength=_RUN_BUCKETS)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some])], ["run", "documents"])

    schema = "run bigint, documents bigint"
    texts = documents.select(text)
    total = documents.count()
    least = max(2, share * total)

    def often(counts: DataFrame) -> DataFrame:
        return counts.groupBy("run").agg(F.sum("documents").alias("n")).where(F.col("n") >= least)

    full = np.zeros(_RUN_BUCKETS, bool)
    full[[row["run"] for row in often(texts.mapInArrow(by_bucket, schema)).collect()]] = True
    if not full.any():
        return {}

    def by_run(batches):
        for batch in batches:
            seen = [runs[full[(runs % np.uint64(_RUN_BUCKETS)).astype(np.int64)]] for _, runs, _, _ in _text_sets(batch.column(0), {})]
            runs, count = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(count)], ["run", "documents"])

    common = often(texts.mapInArrow(by_run, schema)).collect()
    scale = discount / np.log(1 / share)
    return {row["run"] % 2**64: float(1 - discount + scale * np.log(total / row["n"])) for row in common}


def _draw_table(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random r, log c and beta of the sampling scheme, for every hash point."""
    rng = np.random.default_rng(seed)
    return rng.gamma(2, 1, _POINTS), np.log(rng.gamma(2, 1, _POINTS)), rng.random(_POINTS)


def _samples(runs: np.ndarray, weights: np.ndarray, border: np.ndarray, draws: int):
    """For each draw, the sampled run of each row that has runs, mixed with its level.

    Each run's hash picks its r, c and beta from a table. Most runs weigh 1, for
    which the scheme's value is tabulated as well. Values in the table are ranked by
    further hash bits, so that two runs never tie.
    """
    r, log_c, beta = _draw_table(0)
    filled = np.flatnonzero(np.diff(border))
    first = border[filled]
    other = np.flatnonzero(weights != 1.0)
    log_weight = np.log(weights[other])
    level_of_one = np.floor(beta)
    value_of_one = log_c - r * (level_of_one - beta) - r
    for draw in range(draws):
        hashes = (runs ^ np.uint64(0xA0761D6478BD642F * (2 * draw + 1) % 2**64)) * np.uint64(0xE7037ED1A0B428DB)
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x8EBC6AF09C88C6E3)
        point = (hashes >> np.uint64(48)).astype(np.int64)
        value = value_of_one[point]
        level = None
        if len(other):
            at = point[other]
            steps = np.floor(log_weight / r[at] + beta[at])
            value[other] = log_c[at] - r[at] * (steps - beta[at]) - r[at]
            level = np.zeros(len(runs), np.int64)
            level[other] = steps
        value += (hashes & np.uint64(0xFFFFFFFF)).astype(float) * 1e-16
        least = np.minimum.reduceat(value, first)
        winner = np.flatnonzero(value == np.repeat(least, np.diff(border)[filled]))
        owner = np.searchsorted(first, winner, side="right") - 1
        _, one = np.unique(owner, return_index=True)
        winner = winner[one]
        chosen = runs[winner]
        yield filled, chosen if level is None else chosen ^ tokens.mix(level[winner].astype(np.uint64))


def sketch(text: str | Column, common: dict[int, float], *, bands: int = BANDS, draws: int = 5) -> Column:
    """Digest of a text's weighted set, its total weight, and one key for each band.

    Null texts and texts without a word have a digest but no bands.
    """

    def sketches(texts: pa.Array) -> pa.Array:
        from hashlib import blake2b

        digests, totals, keys = [], [], []
        for rows, runs, weights, border in _text_sets(texts, common):
            table = np.zeros((rows.count, bands), np.uint64)
            if len(runs):
                for k, (filled, chosen) in enumerate(_samples(runs, weights, border, bands * draws)):
                    table[filled, k // draws] = tokens.mix(table[filled, k // draws] * np.uint64(31) + chosen + np.uint64(k))
            for k in range(rows.count):
                own = slice(border[k], border[k + 1])
                digests.append(blake2b(runs[own].tobytes() + weights[own].tobytes(), digest_size=16).digest())
                totals.append(float(weights[own].sum()))
                keys.append(table[k].view(np.int64) if border[k] < border[k + 1] else ())
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(totals, pa.float64()), pa.array(keys, pa.list_(pa.int64()))],
            ["digest", "weight", "bands"],
        )

    return F.arrow_udf(sketches, _SKETCH_TYPE)(text)


def weighted_set(text: str | Column, common: dict[int, float]) -> Column:
    """Sorted run hashes of a text and their weights."""

    def sets(texts: pa.Array) -> pa.Array:
        runs_of, weights_of = [], []
        for rows, runs, weights, border in _text_sets(texts, common):
            for k in range(rows.count):
                own = slice(border[k], border[k + 1])
                runs_of.append(runs[own].view(np.int64))
                weights_of.append(weights[own].astype(np.float32))
        kinds = (pa.list_(pa.int64()), pa.list_(pa.float32()))
        return pa.StructArray.from_arrays([pa.array(runs_of, kinds[0]), pa.array(weights_of, kinds[1])], ["runs", "weights"])

    return F.arrow_udf(sets, "runs array<bigint>, weights array<float>")(text)


def long_keys(weighted: str | Column) -> Column:
    """The long keys of a weighted set: each joins a few of ``draws`` samples of its runs."""
    draws = 120
    taken = np.random.default_rng(1).permuted(np.tile(np.arange(draws), (LONG_KEYS, 1)), axis=1)[:, :LONG_KEY_DRAWS]

    def keys(sets: pa.Array) -> pa.Array:
        lists = sets.field("runs")
        border = lists.offsets.to_numpy()
        runs = lists.values.to_numpy()[border[0] : border[-1]].view(np.uint64)
        weights = sets.field("weights").values.to_numpy()[border[0] : border[-1]].astype(float)
        table = np.zeros((len(sets), LONG_KEYS), np.uint64)
        if len(runs):
            for k, (filled, chosen) in enumerate(_samples(runs, weights, border - border[0], draws)):
                for key in np.flatnonzero((taken == k).any(axis=1)):
                    table[filled, key] = tokens.mix(table[filled, key] * np.uint64(31) + chosen + np.uint64(k))
        return pa.array(list(table.view(np.int64)), pa.list_(pa.int64()))

    return F.arrow_udf(keys, "array<bigint>")(weighted)


def _weighted_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Sum of the smaller weights over sum of the larger weights of two weighted sets."""

    def parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        runs, weights = column.field("runs"), column.field("weights")
        border = runs.offsets.to_numpy()
        return border, runs.values.to_numpy().view(np.uint64), weights.values.to_numpy()

    (a, a_runs, a_weights), (b, b_runs, b_weights) = parts(left), parts(right)
    result = np.zeros(len(left))
    for k in range(len(left)):
        one, two = slice(a[k], a[k + 1]), slice(b[k], b[k + 1])
        _, at, to = np.intersect1d(a_runs[one], b_runs[two], assume_unique=True, return_indices=True)
        shared = float(np.minimum(a_weights[one][at], b_weights[two][to]).sum())
        total = float(a_weights[one].sum()) + float(b_weights[two].sum()) - shared
        result[k] = shared / total if total else 1.0
    return pa.array(result)


def weighted_jaccard(left: str, right: str) -> Column:
    """Weighted Jaccard similarity of two columns of weighted sets; two empty sets are equal."""
    return F.arrow_udf(_weighted_jaccard, "double")(left, right)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose weighted sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("set").alias("a_set"))
    right = sets.select(F.col("node").alias("b"), F.col("set").alias("b_set"))
    compared = pairs.join(left, "a").join(right, "b")
    return compared.where(weighted_jaccard("a_set", "b_set") >= similarity).select("a", "b")


def _linked_groups(members: DataFrame, sets: DataFrame, similarity: float, partners: int = 6) -> DataFrame:
    """Group label of each node that links to another one, from band members (band, node, weight).

    First each text meets the most central one of another group in its bands: edited
    copies of one text differ more from each other than from that text, which
    shares bands with most of them. Then each meets about ``partners`` random texts
    of each of its bands, round by round, while that joins groups and a text has more
    others left than a block holds. What is still apart then meets in blocks, so no
    group is left apart for want of a partner.
    """
    crowds = members.groupBy("band").agg(F.count("*").alias("crowd"))
    central = members.join(crowds, "band").groupBy("node").agg(F.sum("crowd").alias("centre"))
    labelled = members.join(central, "node").withColumns({"label": F.col("node"), "crowd": F.lit(0)})
    links, before, turn = None, 0, 0
    while True:
        # Pairs across groups in a band: all its pairs less those within a group.
        parts = labelled.groupBy("band", "label").agg(F.count("*").alias("n"))
        across = parts.groupBy("band").agg((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)).alias("across"), F.sum("n").alias("crowd"))
        across = checkpointed(across.where("across > 0"))
        labelled = checkpointed(labelled.drop("crowd").join(across.select("band", "crowd"), "band"))
        rows, apart = labelled.count(), across.agg(F.sum("across")).first()[0] or 0
        last = turn > 0 and (apart <= BLOCK_TEXTS * rows or apart > 0.8 * before)
        before = apart
        if last:
            found = checkpointed(_compared_in_blocks(checkpointed(_across_groups(labelled, sets)), sets, similarity))
        else:
            pivot = F.struct("centre", "node", "label", "weight")
            if turn == 0:
                pivots = labelled.groupBy("band").agg(F.max(pivot).alias("pivot"))
            else:
                draw = F.pmod(F.xxhash64(F.lit(turn), "band", "node"), F.lit(1 << 20)) / (1 << 20)
                pivots = labelled.where(draw < partners / F.col("crowd")).select("band", pivot.alias("pivot"))
            met = labelled.join(pivots, "band").where("label <> pivot.label")
            met = met.where(_similar_totals("weight", "pivot.weight", similarity))
            if turn == 0:
                met = met.groupBy("node").agg(F.max("pivot").alias("pivot"))
            met = met.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()
            found = checkpointed(_verified(met, sets, similarity))
        free_unused_files(members.sparkSession)
        links = found if links is None else links.unionByName(found)
        labels = groups(links)
        if last or not rows:
            return labels
        labelled = labelled.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        turn += 1


def _similar_totals(one: str, two: str, similarity: float) -> Column:
    """The smaller total weight over the larger one bounds the similarity from above."""
    return F.least(one, two) >= similarity * F.greatest(one, two) - 1e-6


def _across_groups(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (band, node, label, weight) of texts that share a long key with a text of another label.

    The long keys stand in for the bands. At a similarity of 0.8, 99.9 % of the pairs share
    one or more, whether they share one band or many.
    """
    texts = labelled.groupBy("node").agg(F.first("label").alias("label"), F.first("weight").alias("weight"))
    keyed = texts.join(sets, "node").withColumn("keys", long_keys("set"))
    keyed = checkpointed(keyed.select(F.explode("keys").alias("band"), "node", "label", "weight"))
    apart = keyed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return keyed.join(apart, "band", "left_semi")


def _compared_in_blocks(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect what is similar within each band, without a row for each pair.

    A band is dealt into blocks of a bounded size, and every two blocks meet in one
    call. Labels that fill a block have blocks of their own, which do not meet each other.
    """
    parts = placed.groupBy("band", "label").agg(F.count("*").alias("texts"), F.sum("weight").alias("runs"))
    filled = F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("runs") / BLOCK_RUNS)
    parts = parts.withColumn("own", F.when(filled > 1, F.col("label")))
    sizes = parts.groupBy("band", "own").agg(F.sum("texts").alias("texts"), F.sum("runs").alias("runs"))
    sizes = checkpointed(sizes.select("band", "own", F.ceil(filled).alias("blocks")))
    block = F.xxhash64("own", "k")
    blocks = sizes.select("band", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("k")).select("band", "own", block.alias("one"))
    others = blocks.select("band", F.col("own").alias("other"), F.col("one").alias("two"))
    meetings = blocks.join(others, "band").where("one <= two AND (own IS NULL OR other IS NULL OR own <> other)")
    meetings = meetings.select("band", "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))

    large = sizes.where("own IS NOT NULL").select("band", F.col("own").alias("label"), "own", F.col("blocks").alias("many"))
    pool = sizes.where("own IS NULL").select("band", "blocks")
    dealt = placed.join(large, ["band", "label"], "left").join(pool, "band", "left")
    dealt = dealt.withColumn("k", F.pmod(F.xxhash64("node"), F.coalesce("many", "blocks")))
    dealt = dealt.select("band", "node", block.alias("block")).join(meetings, ["band", "block"])
    dealt = dealt.join(sets, "node").select("band", "one", "two", "node", "set.runs", "set.weights")
    node = dealt.schema["node"].dataType.simpleString()
    return dealt.groupBy("band", "one", "two").applyInArrow(lambda table: _stars(table, similarity), f"a {node}, b {node}")


def _stars(table: pa.Table, similarity: float) -> pa.Table:
    """Each group that similar texts of the table form, as links from one of them to the others."""
    count = table.num_rows
    lengths = pa.compute.list_value_length(table["runs"]).to_numpy()
    runs, weights = (pa.compute.list_flatten(table[name]).to_numpy() for name in ("runs", "weights"))
    alike = _similarities(np.repeat(np.arange(count), lengths), runs, weights, count) >= similarity
    a, b, left = [], [], np.ones(count, bool)
    for start in range(count):
        if left[start]:
            left[start], edge = False, np.array([start])
            while len(edge):
                edge = np.flatnonzero(alike[edge].any(axis=0) & left)
                left[edge] = False
                a.extend([start] * len(edge))
                b.extend(edge)
    node = table["node"]
    return pa.table({"a": node.take(pa.array(a, pa.int64())), "b": node.take(pa.array(b, pa.int64()))})


def _similarities(owner: np.ndarray, runs: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Weighted Jaccard similarity of each two of ``count`` sets, given as (owner, run, weight).

    The smaller of two weights is the sum of the steps between weight levels that both
    reach, so a product of 0/1 matrices with one column for each run and level adds them up.
    """
    order = np.lexsort((weights, runs))
    owner, runs, weights = owner[order], runs[order], weights[order].astype(np.float64)
    total = np.bincount(owner, weights, count)
    new_run = np.append(True, runs[1:] != runs[:-1])
    first = np.flatnonzero(new_run)
    last = np.append(first[1:], len(runs))
    new_level = new_run | np.append(True, weights[1:] != weights[:-1])
    level = np.flatnonzero(new_level)
    end = last[np.searchsorted(first, level, side="right") - 1]
    step = weights[level] - np.where(new_run[level], 0.0, weights[level - 1])
    several = end - level > 1  # what one text alone has is not shared
    level, end, step = level[several], end[several], step[several]
    shared = np.zeros((count, count))
    for k in range(0, len(level), _COLUMNS):
        low, high = level[k : k + _COLUMNS], end[k : k + _COLUMNS]
        size = high - low
        column = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(column)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        reached = np.zeros((count, len(low)), np.float32)
        reached[owner[at], column] = 1
        shared += (reached * step[k : k + _COLUMNS].astype(np.float32)) @ reached.T
    similarities = shared / (total[:, None] + total - shared)
    np.fill_diagonal(similarities, 1.0)
    return similarities


def near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = 0.8,
    bands: int = BANDS,
    draws: int = 5,
) -> DataFrame:
    """One row per document with its group of near-duplicate texts.

    ``keep_id`` is the smallest key of the group and ``kept`` marks the document
    with that key. Texts are linked if their weighted Jaccard similarity reaches
    ``similarity``, and groups are what links connect. Texts without a word
    (null and empty ones too) equal each other. Rows with a null key stand alone.
    """
    common = common_runs(documents, text)
    sketched = documents.select(F.col(key).alias("doc_id"), sketch(text, common, bands=bands, draws=draws).alias("s"))
    sketched = checkpointed(sketched.select("doc_id", "s.*"))
    known = sketched.where("doc_id is not null")
    classes = checkpointed(
        known.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("weight").alias("weight"), F.first("bands").alias("bands"))
    )
    members = classes.select("node", "weight", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").count().where("count > 1")
    members = checkpointed(members.join(crowded, "band", "left_semi"))
    wanted = members.select("node").distinct()
    sets = documents.select(F.col(key).alias("node"), F.col(text).alias("body")).join(wanted, "node", "left_semi")
    sets = checkpointed(sets.dropDuplicates(["node"]).select("node", weighted_set("body", common).alias("set")))
    labels = _linked_groups(members, sets, similarity)

    of_class = classes.select("digest", "node").join(labels, "node", "left")
    of_class = of_class.select("digest", F.coalesce("label", "node").alias("keep_id"))
    placed = known.select("doc_id", "digest").join(of_class, "digest")
    sizes = placed.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    placed = placed.join(sizes, "keep_id").select("doc_id", "keep_id", "group_size")
    alone = sketched.where("doc_id is null").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return placed.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def without_near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document of each group that stays, with all its columns.

    Rows that share a key stay together if one of them does.
    """
    of = unused_name(documents, "kept_key")
    kept = near_duplicates(documents, key=key, text=text).where("kept").select(F.col("doc_id").alias(of))
    return documents.join(kept, F.col(key).eqNullSafe(F.col(of)), "left_semi")
