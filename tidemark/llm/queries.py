"""Corpus jobs over a folder of tables; each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    exact_duplicates,
    importance_resampling,
    language,
    lexical_search,
    license_scan,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    toxicity,
    url_reputation,
)
from tidemark.llm.training import held_out

PAGE_RULES = (
    url_reputation.Rule("allow", "org", "/"),
    url_reputation.Rule("block", "example.org", "/es/"),
    url_reputation.Rule("block", "example.org", "/en/1"),
    url_reputation.Rule("allow", "com", "/fr/"),
    url_reputation.Rule("block", "com", "/de/"),
)


LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page: by rule where one fits, else by its host's reputation.

    The pages that a rule decides are the labelled outcomes: the rules are what
    reviewers found out about hosts, and the method carries it to the other pages.
    """
    pages = _table(spark, root, "pages")
    host, path = url_reputation.url_host("url"), url_reputation.url_path("url")
    decided = url_reputation.matching_rule(host, path, PAGE_RULES)
    outcomes = pages.select(host.alias("host"), (decided["verdict"] == "allow").alias("good"))
    return url_reputation.judged_urls(pages, outcomes, PAGE_RULES)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses and rights notices of every document, and how surely it has any."""
    scanned = _table(spark, root, "documents").select("doc_id", license_scan.scan("text", LICENSE_PHRASES).alias("s"))
    words, phrases = F.col("s.phrases.word"), F.col("s.phrases.label")
    labels = F.array_sort(F.array_distinct(F.concat(phrases, F.col("s.detections.label"))))
    sure = F.when(F.size(phrases) > 0, F.lit(0.9)).otherwise(0.0)
    return scanned.select(
        "doc_id",
        F.col("s.n_words").alias("n_words"),
        F.size(words).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases)), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.greatest(sure, F.coalesce(F.array_max("s.detections.confidence"), F.lit(0.0))).alias("score"),
        F.col("s.detections").alias("detections"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document and the sentences that cause it."""
    documents = _table(spark, root, "documents")
    model = toxicity.fit(documents, _table(spark, root, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.score("text", model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.7).cast("int").alias("predicted"), "t.sentences")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, exact or with up to a fifth of the words edited."""
    return decontamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same text, and the one of each group that stays."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def language_guesses(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    documents = _table(spark, root, "documents")
    model = language.fit(documents)
    guessed = documents.select("doc_id", held_out("doc_id").alias("held_out"), language.guess("text", model).alias("g"))
    return guessed.select("doc_id", "held_out", F.col("g.lang").alias("lang_pred"), "g.score")


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return exact_duplicates.exact_duplicates(_table(spark, root, "documents"))


def label_weights(labels: DataFrame) -> DataFrame:
    """Sampling weight of labelled documents: good ones are twice as likely, bad ones half."""
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    return labels.select("doc_id", weight.alias("weight"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to the training mix."""
    quality_weights = label_weights(_table(spark, root, "labels"))
    return mixing.mix(_table(spark, root, "documents"), quality=quality_weights)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document."""
    documents = _table(spark, root, "documents")
    model = quality.fit(documents, _table(spark, root, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _written(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document, as kind:start:end in characters."""
    documents = _table(spark, root, "documents")
    found = personal_data.with_personal_data(documents, personal_data.fit(documents))
    kinds = personal_data.KINDS
    certain = F.concat(*(_written(F.col(kind), kind) for kind in kinds))
    everything = []
    for kind in kinds:
        wanted = F.lit(kind)
        likely = F.filter("likely", lambda x: x["kind"] == wanted)
        both = F.concat(*(F.transform(y, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))) for y in (F.col(kind), likely)))
        everything.append(_written(F.array_sort(both), kind))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(F.array_join(certain, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*everything), ",").alias("spans"),
    )


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    ranked = lexical_search.ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """Documents by how much they look like the benchmark, and the 5 % that are drawn for it."""
    return importance_resampling.resampled(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.with_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
