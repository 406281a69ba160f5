"""Every stage of the corpus pipeline on a small corpus with planted copies, leaks and toxic texts."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept_key string, DIGEST string, size string, taken string, label int"


def invented(rng, words):
    return " ".join("".join(rng.choice("abcdefghiklmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Tables and planted keys. All texts are made up; "vilewords" stands for toxic speech."""
    rng, root = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    texts = {k: invented(rng, 80) for k in range(400)}
    toxic = set(range(0, 400, 5))
    for k in toxic:
        texts[k] += ". such vilewords here. " + invented(rng, 5)
    items = [invented(rng, 20) for _ in range(4)]
    exact, near, leaks = {500: 1, 501: 1, 502: 7}, {510: 2, 511: 3}, {520: 0, 521: 3}
    texts |= {k: texts[of].replace(" ", " \n", 5) for k, of in exact.items()}
    texts |= {k: texts[of] + " end" for k, of in near.items()}
    texts |= {k: f"{invented(rng, 30)} {items[i]} {invented(rng, 30)}" for k, i in leaks.items()}
    texts |= {600: None, 601: "", 602: " "}
    rows = [(k, t, None, [None, "web", "books"][k % 3], len(t or ""), "own", "own", "own", "own", None) for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(k, k % 2, int(k in toxic)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    gone = {"toxicity": toxic, "exact_dedup": {*exact, 601, 602}, "near_dedup": set(near), "decontamination": set(leaks)}
    return root, gone


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_a_filtering_stage_drops_what_it_is_for(spark, corpus, name, stage):
    root, gone = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # Near copies are judged without exact ones, as in the pipeline.
    docs = docs.where(~F.col("doc_id").isin(*gone["exact_dedup"])) if name == "near_dedup" else docs
    left = stage(spark, docs, root)
    assert left.columns == docs.columns
    dropped = {r["doc_id"] for r in docs.select("doc_id").collect()} - {r["doc_id"] for r in left.collect()}
    if name == "exact_dedup":  # null, empty and blank texts: a blank is one space, not empty
        assert dropped == gone[name] - {602}
    else:
        assert dropped == gone[name]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, corpus, name, stage):
    root, _ = corpus
    assert stage(spark, spark.read.parquet(f"{root}/documents.parquet").limit(0), root).count() == 0


def test_the_whole_pipeline(spark, corpus):
    root, gone = corpus
    before = {r["doc_id"]: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    mixed = corpus_pipeline.run(spark, root).collect()
    keys = {r["doc_id"] for r in mixed}
    assert len(keys) == len(mixed) and not keys & set().union(*gone.values())
    assert all(r["text"] == before[r["doc_id"]]["text"] and 0 < r["taken"] <= 2 * r["size"] for r in mixed)
    clean = [k for k, r in before.items() if (r["text"] or "").strip() and not any(k in g for g in gone.values())]
    assert len(mixed) > len(clean) / 2
