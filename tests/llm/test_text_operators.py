"""Scores, languages, licenses, personal data, leaks, mixes and url verdicts on made-up rows."""

import random
import re
from itertools import product
from re import _parser

import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    language,
    license_rules,
    license_scan,
    mixing,
    personal_data,
    quality,
    queries,
    toxicity,
    url_reputation,
)
from tidemark.llm.training import hash_share, held_out

ODD_TEXTS = [None, "", "   ", "\n\n", "...", "x" * 5_000, "é " * 3_000, "word\u0000word", "😀 ok"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def invented(rng, letters, words):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    """600 documents; the bad word and the bars are made up to stand for toxic and poor texts."""
    rng = random.Random(5)
    rows = []
    for k in range(600):
        sentences = [invented(rng, "abcdefgh", 9) for _ in range(6)]
        toxic, good = int(k % 5 == 0), int(k % 4 != 0)
        if toxic:
            sentences[rng.randrange(6)] += " vilewords" + rng.choice(["", "es", "en"])
        text = ". ".join(sentences) if good else " | ".join(". ".join(sentences).split())
        rows.append((k, text, toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


def held_out_accuracy(frame, score, label, least):
    right = (F.col("score") >= least) == (F.col(label) == 1)
    scored = frame.where(held_out("doc_id")).withColumn("score", score)
    return scored.select(F.avg(right.cast("double"))).first()[0]


def test_toxicity_on_held_out_documents_and_its_sentences(spark, labelled):
    model = toxicity.fit(labelled, labelled)
    assert held_out_accuracy(labelled, toxicity.score("text", model)["score"], "toxic", 0.7) > 0.95
    text = "abc def gab. bad vilewordsen here. cab bed"
    found = documents(spark, [text, *ODD_TEXTS]).select(toxicity.score("text", model).alias("t")).select("t.*").collect()
    assert [(s["start"], s["end"]) for s in found[0]["sentences"]] == [(3, 6)]
    assert found[1]["score"] == found[2]["score"] == 0 and all(0 <= r["score"] <= 1 for r in found)


def test_quality_on_held_out_documents(spark, labelled):
    model = quality.fit(labelled, labelled)
    assert held_out_accuracy(labelled, quality.score("text", model), "quality", 0.5) > 0.95
    scores = [r[0] for r in documents(spark, ODD_TEXTS).select(quality.score("text", model)).collect()]
    assert scores[0] == scores[1] == 0 and all(0 <= score <= 1 for score in scores)


def test_classifiers_without_labels(spark, labelled):
    none = labelled.limit(0)
    for texts in (labelled.limit(5), none):
        assert texts.select(toxicity.score("text", toxicity.fit(texts, none))).count() == texts.count()
        assert texts.select(quality.score("text", quality.fit(texts, none))).count() == texts.count()


def test_language_of_known_and_unseen_words(spark):
    rng = random.Random(6)
    letters = {"aa": "abcdeé", "bb": "defghß", "cc": "klmnop"}
    rows = [(k, invented(rng, letters[lang], 40), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 80)]
    texts = spark.createDataFrame([*rows, (900, "abc", None)], "doc_id long, text string, lang string")
    model = language.fit(texts)
    guessed = texts.where(held_out("doc_id")).withColumn("g", language.guess("text", model)["lang"])
    assert guessed.where("g <> lang").count() == 0
    odd = documents(spark, ["klmnoplkm", "123 456", *ODD_TEXTS]).select(language.guess("text", model).alias("g")).select("g.*")
    found = [r["lang"] for r in odd.collect()]
    assert found[:7] == ["cc", "und", "und", "und", "und", "und", "und"]
    assert texts.select(language.guess("text", language.fit(texts.limit(0)))["lang"]).distinct().collect() == [("und",)]


def test_license_rules_yield_to_longer_and_earlier_ones(spark):
    texts = [
        "x GNU General Public License, version 3 or any later version. All rights reserved",
        "Released under the MIT License.",
        "Creative Commons Attribution-ShareAlike 4.0; CC BY-NC 4.0",
        "Copyright 2020 by nobody",
        *ODD_TEXTS,
    ]
    phrases = {"all rights reserved": "reserved"}
    rows = documents(spark, texts).select(license_scan.scan("text", phrases).alias("s")).select("s.*").collect()
    labels = [[d["label"] for d in row["detections"]] for row in rows]
    assert labels[:4] == [["gpl-3-or-later", "reserved"], ["mit"], ["cc-by-sa-4.0", "cc-by-nc-4.0"], ["copyright"]]
    assert not any(labels[4:]) and [p["word"] for p in rows[0]["phrases"]] == [11]
    assert rows[4]["n_words"] == 0 and rows[9]["n_words"] == 1


def written_out(parsed):
    """Texts for every alternative of a parsed expression, with and without each optional part."""
    parts = []
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            parts.append([chr(value)])
        elif name == "IN":
            kind, first = value[0]
            one_of_kind = "0" if str(first) in ("CATEGORY_DIGIT", "CATEGORY_WORD") else " "
            parts.append([chr(first) if str(kind) == "LITERAL" else one_of_kind])
        elif name == "ANY":
            parts.append(["x"])
        elif name == "BRANCH":
            parts.append([text for branch in value[1] for text in written_out(branch)])
        elif name == "SUBPATTERN":
            parts.append(written_out(value[-1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            once = written_out(value[2])
            parts.append(["", *once] if value[0] == 0 else [text * value[0] for text in once])
    return ["".join(choice) for choice in product(*parts)]


def test_gates_of_license_rules_cover_every_alternative():
    for rule in license_rules.RULES:
        pattern = license_rules.expression(rule)
        texts = [text for text in written_out(_parser.parse(pattern)) if re.search(pattern, text)]
        assert texts, rule
        assert [text for text in texts if not license_scan.gate_words(text) & set(rule.gate)] == [], rule


def test_license_notices_next_to_signs_and_digits(spark):
    texts = {
        "\u00a9 2021 Acme": "copyright",
        "\u00a92021 Acme": "copyright",
        "may not be used to train models": "no-ai-training",
        "unter einer freien Lizenz": "free-license",
        "a Responsible AI License": "openrail",
        "the \u201cMIT License\u201d": "mit",
        "under MPL2.0": "mpl-2.0",
    }
    rows = documents(spark, list(texts)).select("doc_id", license_scan.scan("text", {})["detections"]["label"].alias("found"))
    assert [r["found"] for r in rows.orderBy("doc_id").collect()] == [[label] for label in texts.values()]


def test_certain_personal_data_equals_plain_matching(spark):
    # Addresses and numbers made up for this test; 4111111111111111 passes the card checksum.
    text = "a.b@c.de, x@y@z.co x 1.2.3.4 256.1.1.1 007.8.9.10.11, 4111 1111-1111 1111, 4111111111111112, +1 (487) 555-7209 +12 a@b.c_d@e.f"
    texts = [text, "1" * 30_000, "a." * 20_000 + "@b.c", "é 😀 me@here.org", *ODD_TEXTS]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    spans = {k: personal_data.certain_spans(F.coalesce("text", F.lit("")), k).alias(k) for k in personal_data.KINDS}
    found = documents(spark, texts).select(*spans.values()).collect()
    for row, body in zip(found, texts, strict=True):
        for kind, pattern in patterns.items():
            matches = [m for m in re.finditer(pattern, body or "") if kind != "ip" or all(int(x) < 256 for x in m[0].split("."))]
            assert [(s["start"], s["end"]) for s in row[kind]] == [m.span() for m in matches]
    assert [s["value"] for s in found[0]["card"]] == ["4111 1111-1111 1111"]
    assert [s["value"] for s in found[0]["phone"]] == ["+1 (487) 555-7209"]


def test_boosted_trees_add_phone_numbers_without_country_code(spark):
    rng = random.Random(7)
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"  # invented numbers
    texts = [f"call +1 {number()} now" if k % 2 else f"item {rng.randint(10**7, 10**9)} in stock" for k in range(900)]
    model = personal_data.fit(documents(spark, texts))
    rows = documents(spark, ["call (487) 555-7209 now", "item 48755572 in stock", *ODD_TEXTS])
    found = [r["likely"] for r in personal_data.with_personal_data(rows, model).collect()]
    assert [tuple(x) for x in found[0]] == [("phone", 5, 19)] and not any(found[1:])


def test_boosted_trees_learn_from_every_document(spark):
    # Only documents in the upper half of the hash range hold examples; the numbers are made up.
    number = F.format_string("(487) 555-%04d", F.col("id") % 10_000)
    example = F.when(F.col("id") % 2 == 0, F.concat(F.lit("call +1 "), number)).otherwise(F.format_string("item %d", F.col("id") + 10**8))
    texts = spark.range(18_000).select(F.col("id").alias("doc_id"), F.when(hash_share("id") >= 0.5, example).otherwise("nothing").alias("text"))
    model = personal_data.fit(texts)
    assert model.trees and model.threshold < 1


def test_boosted_trees_learn_among_bare_numbers_and_spelled_out_addresses(spark, scratch):
    rng = random.Random(17)
    # Numbers and addresses made up for this test.
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    name = lambda: invented(rng, "abcdefgh", 1)
    kinds = [
        lambda: f"call +1 {number()} now",
        lambda: f"call {number()} now",
        lambda: f"ask {number()} now",
        lambda: f"item {rng.randint(10**7, 10**9)} in stock since 2021-03-{rng.randint(10, 28)}",
        lambda: f"mail {name()} [at] {name()}.org",
        lambda: f"they met at {name()}.then left",
    ]
    rows = ["call (487) 555-7209 now", "mail kim [at] example.org", "item 48755572 in stock since 2021-03-14", "they met at noon.then left"]
    documents(spark, [*rows, *(kinds[k % 6]() for k in range(1_800))]).write.parquet(f"{scratch}/documents.parquet")
    found = queries.personal_data_spans(spark, scratch).where("doc_id < 4").orderBy("doc_id").collect()
    assert [r["spans"] for r in found] == ["phone:5:19", "email:5:25", "", ""]


def test_leaks_with_edits_against_brute_force(spark):
    rng = random.Random(8)
    items = [invented(rng, "abcdefghijkl", n) for n in (1, 2, 6, 20, 35, 60) for _ in range(5)]
    texts, planted = [], set()
    for k, item in enumerate(items * 3):
        words = item.split()
        for _ in range(int(0.15 * len(words))):
            words[rng.randrange(len(words))] = "edited"
        planted.add((len(texts), k % len(items)))
        texts.append(" ".join([invented(rng, "mnopqrst", 50), *words, invented(rng, "mnopqrst", 50)]).upper())
    texts += [invented(rng, "mnopqrst", 300) for _ in range(20)] + ODD_TEXTS
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = {(r[0], r[1]) for r in decontamination.contaminated(documents(spark, texts), benchmark, block=20).collect()}
    assert len(found & planted) >= 0.97 * len(planted)
    assert all(doc < len(items) * 3 for doc, _ in found)
    assert decontamination.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0
    clean = decontamination.without_benchmark(documents(spark, texts), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {doc for doc, _ in found}


def test_short_leaks_within_long_runs_of_known_word_pairs(spark):
    rng = random.Random(18)
    known = [invented(rng, "abcdefghijkl", 1) + str(k) for k in range(25)]
    prose = lambda n: " ".join(rng.choice(known) for _ in range(n))
    items = [prose(n) for n in (2, 3, 4, 5, 6, 7, 8) for _ in range(30)]
    texts = [f"{prose(rng.randint(40, 60))} {item} {prose(40)}" for item in items]
    benchmark = spark.createDataFrame([*enumerate([*items, *(prose(80) for _ in range(60))])], "item_id long, text string")
    found = {(r[0], r[1]) for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    missed = [len(item.split()) for k, item in enumerate(items) if (k, k) not in found]
    assert len(missed) <= 0.01 * len(items), missed


def test_mix_meets_targets_and_prefers_good_documents(spark):
    rng = random.Random(9)
    rows = [(k, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", "d", None])) for k in range(3_000)]
    texts = spark.createDataFrame([*rows, (None, "one two", "a"), (5, None, "b")], "doc_id long, text string, source string")
    weights = texts.selectExpr("doc_id", "IF(doc_id % 2 = 0, 4.0, 0.5) AS weight")
    mixed = mixing.mix(texts, quality=weights)
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, mixing.mix(texts.repartition(7), quality=weights).collect()))
    assert mixed.count() == 3_002 and mixed.where("taken > 2 * size OR taken < 0").count() == 0
    sources = mixed.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(s["taken"] - s["target"]) <= 1 for s in sources)
    assert sum(s["target"] for s in sources) == pytest.approx(1.5 * sum(s["source_size"] for s in sources))
    part = mixed.join(texts.where("source = 'c'").select("doc_id"), "doc_id").where("size > 0")
    share = {r["even"]: r["s"] for r in part.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.avg(F.col("taken") / F.col("size")).alias("s")).collect()}
    assert share[True] > 1.5 * share[False]
    assert mixing.mix(texts.limit(0)).count() == 0


def test_source_targets_reshare_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 400), (None, 90)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 900 words to share; weights 5, 2, 1, 5. Caps 20, 200, 800, 180: all but c reach theirs.
    assert targets == {"a": 20, "b": 200, None: 180, "c": 500}


def test_urls_follow_rules_then_reputation(spark):
    rules = [url_reputation.Rule("allow", "org", "/"), url_reputation.Rule("block", "bad.org", "/x")]
    urls = ["HTTP://A.Bad.ORG/x/1?q", "http://notbad.org/x", "https://fine.example.com/1#a", "http://spam.example.net", None, "no scheme", "http://new.example.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("fine.example.com", k > 1) for k in range(60)] + [("spam.example.net", k > 55) for k in range(60)]
    outcomes = spark.createDataFrame([*seen, (None, True)], "host string, good boolean")
    found = {r["page_id"]: r for r in url_reputation.judged_urls(pages, outcomes, rules).collect()}
    assert [found[k]["verdict"] for k in range(4)] == ["block", "allow", "allow", "block"]
    assert (found[0]["host"], found[0]["path"], found[0]["rule"]) == ("a.bad.org", "/x/1", "bad.org/x")
    assert all((found[k]["host"], found[k]["path"], found[k]["rule"]) == ("", "", None) for k in (4, 5))
    assert len(found) == len(urls)
    bounds = {(r["level"], r["name"]): r for r in url_reputation.host_reputation(outcomes).collect()}
    fine = bounds["host", "fine.example.com"]
    assert bounds["all", ""]["rate"] < fine["rate"] < 58 / 60 and fine["bound"] < fine["rate"]


@pytest.mark.parametrize("toxic_share", [0.55, 0.8])
def test_toxicity_learns_when_most_labels_are_toxic(spark, toxic_share):
    """The marker word is made up to stand for toxic speech."""
    rng, rows = random.Random(1), []
    for k in range(900):
        text = " ".join(rng.choices(["sea", "boat", "tide", "net", "rope", "harbour"], k=30)) + "."
        toxic = int(rng.random() < toxic_share)
        rows.append((k, text + (" You grumblers all. " if toxic else " ") + text, toxic))
    rows.append((901, "long tide. " * 30_000 + "Grumblers.", 1))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = frame.withColumn("score", toxicity.score("text", toxicity.fit(frame, frame))["score"])
    right = scored.where(held_out("doc_id")).select(F.avg(((F.col("score") >= 0.7) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_toxicity_learns_from_long_texts(spark):
    """All toxic examples are long; the marker word is made up."""
    rows = [(k, "calm sea. " * 2500 + ("grumblers. " if k % 2 else ""), k % 2) for k in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame)
    low, high = (r["s"] for r in documents(spark, ["calm sea.", "grumblers."]).orderBy("doc_id").select(toxicity.score("text", model)["score"].alias("s")).collect())
    assert low < 0.3 < 0.7 < high
