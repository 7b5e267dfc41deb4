"""Page operators: captures through WARC files, and main texts of invented pages."""

import base64
import gzip
import hashlib
import io

import pytest

from starload.llm import extraction, warc

SCHEMA = "page_id long, url string, html string, payload_bytes string"
PAGES = [(5, "http://a.example/x?q=1", "<p>é</p>", "clash"), (2, "http://a.example/\r\nbad header", "<p>é</p>", None), (9, None, None, None),
         (3, "http://b.example", "", None), (7, "http://c.example/é", "x" * 300_000, None), (2, "http://a.example/\r\nbad header", "<p>é</p>", None),
         (None, "http://d.example", "<p>é</p>", None)]


def test_captures_round_trip(spark):
    files = warc.write_archive(spark.createDataFrame(PAGES, SCHEMA).repartition(3), "2018-11-30T00:00:00Z")
    records = warc.read_records(files)
    assert records.count() == 3 * len(PAGES)
    rows = warc.assemble_transactions(records).select(
        warc.page_id("metadata").alias("page"), "response.payload_digest", "payload_bytes", "response.record_type",
        warc.page_id("original.metadata").alias("to"), "request.target_uri").collect()
    sha = lambda s: base64.b32encode(hashlib.sha1(s.encode()).digest()).decode()
    got = sorted(((r.page, r.payload_digest, r.payload_bytes, r.record_type, r.to) for r in rows), key=str)
    p, e, x = sha("<p>é</p>"), sha(""), sha("x" * 300_000)
    assert got == sorted([(2, p, 9, "response", None), (2, p, 9, "revisit", 2), (5, p, 9, "revisit", 2), (None, p, 9, "revisit", 2),
                          (3, e, 0, "response", None), (9, e, 0, "revisit", 3), (7, x, 300_000, "response", None)], key=str)
    assert {r.target_uri for r in rows if r.page == 9} == {None}


def test_small_payloads_are_never_revisits(spark):
    files = warc.write_archive(spark.createDataFrame(PAGES, SCHEMA), "2018-11-30T00:00:00Z", least_bytes=10)
    assert warc.read_records(files).where("record_type = 'revisit'").isEmpty()


def test_files_are_readable_record_by_record(spark):
    path = warc.write_archive(spark.createDataFrame(PAGES[:1], SCHEMA), "2018-11-30T00:00:00Z").first().path.removeprefix("file://")
    with gzip.open(path) as f:
        kinds = [head["warc-type"] for head, _ in warc.parse_records(f)]
    assert kinds == ["request", "response", "metadata"]
    with pytest.raises(ValueError, match="cut short"):
        list(warc.parse_records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))


def test_no_pages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert warc.assemble_transactions(warc.read_records(warc.write_archive(empty, "2018-11-30T00:00:00Z"))).count() == 0
    assert extraction.extract_main_text(empty).count() == 0


PAGE = """<html><head><title>Site</title><script>if (a < b) document.write("<p>no</p>")</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
{}
<aside>Also read this</aside><div id="comments"><article>First!</article></div><form><label>Name</label></form><footer>&copy; us</footer></body></html>"""
ARTICLE = "<h1>A  title</h1>\n<p>One &amp; <b>t</b>wo<br>three<p>Yes.<ul><li>item<li>other</ul><div class='ad'>Buy</div><p>" + "End of it. " * 30


def test_short_lines_stay_without_a_declared_article():
    lines = ["A title", "Short.", "A long paragraph. " * 60, "Brief.", "Also brief.", "Another long one. " * 20, "So it ends.", "Bye."]
    inner = "".join(f"<p>{x}</p>" for x in lines)
    assert extraction.main_text(PAGE.format(f"<div>{inner}</div>")).split("\n") == [x.strip() for x in lines]


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main><article>{}</article></main>", "<div id='content'>{}</div>"])
def test_main_text_without_furniture(frame):
    want = ["A title", "One & two three", "Yes.", "item", "other", ("End of it. " * 30).strip()]
    got = extraction.main_text(PAGE.format(frame.format(ARTICLE))).split("\n")
    assert got == want if "article" in frame else got[-1] == want[-1] and set(got) <= set(want)


LONG = "A long sentence of the article. " * 20


@pytest.mark.parametrize("name", ["page has-sidebar", "research share-price", "related-work", "notice-periods", "widget", "comments"])
def test_classes_do_not_take_the_article(name):
    page = f"<body><div class='{name}'><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div><footer>us</footer></body>"
    assert extraction.main_text(page).split("\n") == ["Title", LONG.strip(), LONG.strip()]
    inside = f"<article><h1>Title</h1><div class='{name}'><p>{LONG}</p></div>" + f"<p>{LONG}</p>" * 9 + "</article>"
    assert len(extraction.main_text(inside).split("\n")) == (10 if name in ("widget", "comments") else 11)


def test_comments_go_also_as_articles():
    comments = "".join(f"<article class='comment' id='c{i}'><p>{LONG}</p></article>" for i in range(3))
    page = f"<main><article><h1>Title</h1><p>{LONG}</p></article></main>{comments}<section class='comment-list'><article>{LONG}</article></section>"
    assert extraction.main_text(page) == "Title\n" + LONG.strip()


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>"])
def test_the_ratio_of_text_to_tags_decides(frame):
    """Lists of links and teasers that nothing marks as such go by their ratio alone."""
    links = "".join(f"<div><i><b><a href='/{i}'>Go {i}</a></b></i></div>" for i in range(12))
    page = frame.format(links) + frame.format(f"<h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p>") + frame.format(links)
    want = ["Title", LONG.strip(), "Short.", LONG.strip()]
    assert extraction.main_text(page).split("\n") == want
    assert len(extraction.main_text(page, threshold=0).split("\n")) == len(want) + 24


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, "u", ""), (3, None, "plain text"), (4, "u", "<article>cut off <b>here"), (5, "u", "<script>only"), (5, "u", "<script>only")]
    got = extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, "", 0), (2, "", 0), (3, "plain text", 10), (4, "cut off here", 12), (5, "", 0), (5, "", 0)]
