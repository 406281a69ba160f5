"""The corpus queries over small made-up tables with odd rows, against plain Python."""

import random
import re

import pytest

from tidemark.llm import components, license_scan, queries
from tidemark.llm.skew import joined_to_groups

ODD_TEXTS = [None, "", " \t\n", "...", "CC BY cc by cc  by", "cc", "General public\nLicense. All rights-reserved", "Ünder all RIGHTS reserved é"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Documents, labels and pages; all texts, hosts and sources are made up for the test."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("tables"))
    texts = ODD_TEXTS + [" ".join(rng.choices(["cc", "by", "CC", "all", "rights", "reserved", "general", "public", "license", "x1"], k=rng.randint(0, 60))) for _ in range(150)]
    sources = [None, "web", "Web", "books", "é"]
    rows = [(k, text, None, sources[k * k % 7 % 5], len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, rng.choice([0, 1, None]), 0) for k in range(0, 150, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    hosts = ["example.org", "News.Example.ORG", "a.com", "deep.a.com", "notexample.org.uk", "b.net", ""]
    paths = ["", "/", "/es/1", "/es", "/en/12?a=/es/", "/fr/x#y", "/de/", "?q=://c.com/fr/", "#/de/"]
    urls = [None, "", "no scheme/es/", "://", "x://y://z/fr/"] + [f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    spark.createDataFrame([(k, url, None) for k, url in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rule_of(host, path):
    """The longest rule for the host or a parent of it whose path the url's path starts with."""
    fits = [r for r in queries.PAGE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_page_verdicts(spark, root):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    found = queries.page_verdicts(spark, root).collect()
    assert sorted(r["page_id"] for r in found) == sorted(urls)
    for row in found:
        rest = (urls[row["page_id"]] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        rule = rule_of(lower(host), path)
        assert (row["host"], row["path"], row["rule"]) == (lower(host), path, rule and rule.host + rule.path)
        assert row["verdict"] == rule.verdict if rule else row["verdict"] in ("allow", "block")


def test_license_notices(spark, root):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = queries.license_notices(spark, root).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for row in found:
        words = WORD.findall(lower(texts[row["doc_id"]]))
        hits = [(k, label) for phrase, label in queries.LICENSE_PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        places, labels = [k for k, _ in hits], sorted({label for _, label in hits})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(hits), ",".join(labels))
        assert (row["first_word"], row["last_word"]) == (min(places, default=None), max(places, default=None))
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def plain_targets(sizes):
    """Shares by weight; sources above twice their size stop there and the excess is shared anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, targets = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(sizes.values()), {}
    while len(targets) < len(order):
        free = [s for s in order if s not in targets]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in over} if over else share
        left -= sum(2 * sizes[s] for s in over)
    return targets


def test_source_mix(spark, root):
    rows = {r["doc_id"]: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for k, r in rows.items()}
    sizes = {s: sum(size[k] for k, r in rows.items() if r["source"] == s) for s in {r["source"] for r in rows.values()}}
    targets, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    found = queries.source_mix(spark, root).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(rows)
    for row in found:
        source = rows[row["doc_id"]]["source"]
        assert (row["size"], row["source_size"]) == (size[row["doc_id"]], sizes[source])
        assert row["target"] == pytest.approx(targets[source]) and 0 <= row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
    assert taken == {s: pytest.approx(t, abs=1) for s, t in targets.items()}


def test_detections_within_earlier_ones_are_dropped():
    rng = random.Random(8)
    for _ in range(300):
        found = [(rng.randrange(6), a, a + rng.randint(1, 12)) for a in rng.choices(range(30), k=rng.randint(0, 25))]
        kept = []
        for rule, start, end in sorted(found, key=lambda x: (x[0], x[1], -x[2])):
            if not any(low <= start and end <= high for _, low, high in kept):
                kept.append((rule, start, end))
        assert license_scan._undominated(found) == sorted(kept, key=lambda x: x[1:])


def test_a_text_of_many_notices(spark):
    text = "Licensed under the MIT License. " * 100_000
    frame = spark.createDataFrame([(text,)], "text string").select(license_scan.scan("text", {}).alias("s"))
    assert frame.selectExpr("size(s.detections)").first()[0] >= 100_000


def test_rows_of_a_large_group_stay_in_many_tasks(spark):
    rows = spark.range(0, 4_000, 1, 16).selectExpr("id", "if(id % 2 = 0, -1, id % 97) as group")
    sizes = rows.groupBy("group").count()
    joined = joined_to_groups(rows, sizes, "group", "count", 4_000, share=4, least=10)
    assert sorted(tuple(r) for r in joined.collect()) == sorted(tuple(r) for r in rows.join(sizes, "group").collect())
    tasks = joined.where("group = -1").selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
    assert len(tasks) == 16 and max(r["count"] for r in tasks) == 125


@pytest.mark.parametrize("star_links", [5, 100_000])
def test_groups_of_random_links_with_a_large_star(spark, star_links):
    rng = random.Random(star_links)
    links = [(0, k) for k in range(1, 60)] + [(rng.randrange(60, 200), rng.randrange(60, 200)) for _ in range(90)]
    label = {node: node for link in links for node in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    alone = {a for a, b in links if a == b} - {x for a, b in links if a != b for x in (a, b)}
    found = components.groups(spark.createDataFrame(links, "a long, b long"), star_links=star_links).collect()
    assert {r["node"]: r["label"] for r in found} == {n: l for n, l in label.items() if n not in alone}
    assert len(found) == len(label) - len(alone)
