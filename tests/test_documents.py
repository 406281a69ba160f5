"""Envelope parsing, archive reading, quarantine and catalog flattening."""

import datetime as dt

from tidemark import schemas
from tidemark.sources import documents

FETCHED = dt.datetime(2025, 4, 29, 5, 0)

# Made-up price documents covering each envelope rule.
DOCS = [
    ("2025-04-28/71/10/prices", '{"success": true, "results": [{"productId": 1, "subTypeName": "Normal", "marketPrice": 1.5, "extra": 3}]}'),
    ("2025-04-28/71/11/prices", '{"results": [{"productId": 2, "subTypeName": "Holofoil", "lowPrice": null}]}'),
    ("2025-04-28/71/12/prices", '{"success": false, "errors": ["x"], "results": [{"productId": 3, "subTypeName": "Normal"}]}'),
    ("2025-04-28/71/13/prices", '{"success": true}'),
    ("2025-04-28/71/14/prices", '{"success": true, "results": [{"productId": 4, "subTypeName": "Nor'),
    ("2025-04-28/71/15/prices", '{"success": true, "results": []}'),
    ("2025-04-29/71/10/prices", '{"success": true, "results": [{"productId": 1, "subTypeName": "Normal"}, {"productId": 1, "subTypeName": "Normal"}]}'),
    ("2025-04-29/71/16/prices", '[1, 2]'),
]


def docs_df(spark):
    return spark.createDataFrame([(p, b, FETCHED) for p, b in DOCS], schemas.PRICE_DOCS)


def test_live_rules(spark):
    rows = documents.parse_envelopes(docs_df(spark)).collect()
    assert sorted(r["productId"] for r in rows) == [1, 1, 1, 2]
    first = [r for r in rows if r["productId"] == 1 and r["price_date"] == dt.date(2025, 4, 28)][0]
    assert first["groupId"] == 10 and first["marketPrice"] == 1.5
    errors = {r["path"]: r["reason"] for r in documents.envelope_errors(docs_df(spark)).collect()}
    assert errors == {
        "2025-04-28/71/12/prices": "failed",
        "2025-04-28/71/14/prices": "unreadable",
        "2025-04-29/71/16/prices": "unreadable",
    }


def test_archive_rules_ignore_success(spark):
    rows = documents.read_archive_prices(docs_df(spark)).collect()
    assert sorted(r["productId"] for r in rows) == [1, 1, 1, 2, 3]
    assert [f.name for f in documents.read_archive_prices(docs_df(spark)).schema.fields] == documents.ROW_COLUMNS


def test_quarantine_reasons(spark):
    q = {r["path"]: r["reason"] for r in documents.quarantined_documents(docs_df(spark)).collect()}
    assert q == {
        "2025-04-28/71/12/prices": "failed",
        "2025-04-28/71/13/prices": "empty",
        "2025-04-28/71/14/prices": "unreadable",
        "2025-04-29/71/16/prices": "unreadable",
    }


def test_read_document_files(spark, scratch):
    import os

    for path, body in DOCS[:2]:
        full = os.path.join(scratch, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as f:
            f.write(body)
    docs = documents.read_document_files(spark, scratch, 71)
    assert sorted(r["path"] for r in docs.collect()) == sorted(p for p, _ in DOCS[:2])
    assert documents.read_archive_prices(docs).count() == 2


def test_one_odd_value_never_costs_a_document(spark):
    # Bodies invented for this test.
    good = '{"productId": 2, "subTypeName": "Normal", "marketPrice": 2.5}'
    bodies = {
        "quoted": '{"success": true, "results": [{"productId": 1, "marketPrice": "1.5"}, %s]}' % good,
        "decimal": '{"success": true, "results": [{"productId": 3.0, "marketPrice": 1}, %s]}' % good,
        "text": '{"success": "yes", "results": [%s]}' % good,
        "wrong": '{"results": [{"productId": "x", "marketPrice": {"a": 1}}, %s]}' % good,
        "trailing": '{"success": true, "results": [%s]} trailing' % good,
        "two": '{"results": []}, {"results": []}',
        "false": '{"success": false, "results": [%s]}' % good,
        "list": "[1]",
        "cut": '{"success": true, "results": [{"productId": 1',
    }
    rows = [(f"2025-01-01/3/{k}/prices", body) for k, body in enumerate(bodies.values())]
    docs = spark.createDataFrame(rows, "path string, body string").selectExpr("*", "timestamp_ntz'2025-01-02' AS fetched_at")
    names = list(bodies)
    got = {}
    for row in documents.parse_envelopes(docs).collect():
        got.setdefault(names[row["groupId"]], []).append((row["productId"], row["marketPrice"]))
    assert got == {
        "quoted": [(1, 1.5), (2, 2.5)],
        "decimal": [(3, 1.0), (2, 2.5)],
        "text": [(2, 2.5)],
        "wrong": [(None, None), (2, 2.5)],
    }
    reasons = {names[int(r["path"].split("/")[2])]: r["reason"] for r in documents.quarantined_documents(docs).collect()}
    assert reasons == {"trailing": "unreadable", "two": "unreadable", "false": "failed", "list": "unreadable", "cut": "unreadable"}
