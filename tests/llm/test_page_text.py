"""Main text of web pages; all pages are made up for the test."""

import random

import pytest

from tidemark.llm.page_text import main_text, with_main_text

ARTICLE = """<!doctype html><html><head><title>No &amp; no</title><style>p > b {}</style></head>
<body class="has-sidebar menu-open"><header><h1>Site</h1></header><nav><a href="/a">Home</a></nav>
<div class="content no-sidebar"><article class="post"><header class="entry-header"><h1>A &lt;title&gt;</h1></header>
<p>First<b>ly</b>,&nbsp;a
  line.<br>And one <a href="x?a=1>2">linked</a>.<p>Second</p><!-- <p>hidden</p> -->
<div class="ad-slot">Buy!</div><script>document.write("<p>x</p>")</script>
<form><label>Mail</label><input name=q></form><ul><li>One<li>Two</ul>
<aside>Aside</aside><section id="comments"><article class="comment"><p>Nice read</p></article></section>
</article></div><div id='cookie-notice'>We use cookies</div><footer>&copy; us</footer></body></html>"""


def test_article_without_what_surrounds_it():
    expected = ["A <title>", "Firstly, a line. And one linked.", "Second", "One", "Two"]
    assert main_text(ARTICLE) == "\n\n".join(expected)


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("only text & more", "only text & more"),
        ("<p>a < b</p><p>c", "a < b\n\nc"),
        ("<article><p>cut &amp", "cut &"),
        ("<article><p>cut</p><p class='x", "cut"),
        ("<p>seen</p><script>never closed <p>x</p>", "seen"),
        ("</div></p><td>x</td><p>\n \t</p>", "x"),
        ("<main><p>It's <i title=it's>fine</i>.</p></main>", "It's fine."),
    ],
)
def test_broken_and_small_pages(page, text):
    assert main_text(page) == text


def prose(rng, words):
    return " ".join(rng.choice(["sea", "boat", "tide", "net", "harbour", "rope"]) for _ in range(words))


def test_what_all_pages_of_a_host_say_is_template(spark):
    rng, rows, expected = random.Random(0), [], {}
    for k in range(40):
        body = [prose(rng, rng.randrange(20, 60)) for _ in range(rng.randrange(2, 6))]
        if k % 3 == 0:  # a passage that many articles share stays
            body.insert(rng.randrange(len(body) + 1), "The same passage in many articles of this host.")
        side = f"<div class=x1>{prose(rng, 8)}</div>"
        page = "<body><div class=x0>Read by sailors everywhere</div><div class=x2>" + "".join(f"<div>{b}</div>" for b in body)
        rows.append((k, "http://a.example/1", f"{page}<div>Send this to a friend</div></div>{side}", "old"))
        expected[k] = "\n\n".join(body)
    # A host with copies of one page only has no template, and neither has a page without a host.
    copies = "<body><div>Copied text</div><div>Another line</div></body>"
    rows += [(100 + k, "http://b.example/", copies, None) for k in range(15)] + [(200, None, copies, None), (201, "x", None, None)]
    expected |= {k: "Copied text\n\nAnother line" for k in [*range(100, 115), 200]} | {201: ""}
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(5)
    got = with_main_text(frame)
    assert got.columns == ["page_id", "url", "html", "text"]
    assert {r["page_id"]: r["text"] for r in got.collect()} == expected


def test_many_hosts_join_by_shuffle(spark, monkeypatch):
    from tidemark.llm import page_text

    rows = [(k, f"http://h{k % 2}.example/", f"<div>Menu</div><main>Story {k}</main>") for k in range(30)] * 2
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    monkeypatch.setattr(page_text, "MAX_BROADCAST_HOSTS", 0)
    got = [(r["page_id"], r["text"]) for r in page_text.with_main_text(frame).collect()]
    assert sorted(got) == sorted([(k, f"Story {k}") for k in range(30)] * 2)
    assert page_text.with_main_text(frame.limit(0)).count() == 0
