"""Archives and main text of pages.  The pages are made up for the tests."""

import base64
import gzip
import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from hubreach.llm.page_text import extract_pages, main_text
from hubreach.llm.warc import archived_pages, read_archives, record_bytes, write_archives

FIELDS = "page_id long, url string, html string"
ODD_PAGES = [
    (5, "http://a.example/x", "<p>one</p>"), (2, None, "<p>one</p>"), (9, "http://b.example", None), (1, "u\r\nv", ""), (7, "http://ü.example", "ü" * 200_000),
    (8, "", "WARC/1.1\r\n\r\n"), (3, "c", "<p>one</p>"), (6, "d", "x"),
]


def test_archives_round_trip(spark):
    first, found = defaultdict(list), {}
    for i, _, page in ODD_PAGES:
        first[page or ""].append(i)
    for i, _, page in ODD_PAGES:
        body, least = (page or "").encode(), min(first[page or ""])
        found[i] = (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "response" if i == least else "revisit", None if i == least else least)
    rows = archived_pages(spark.createDataFrame(ODD_PAGES, FIELDS)).collect()
    odd = archived_pages(spark.createDataFrame([(None, "a", "x"), (4, "b", "x"), (None, "c", "y")], FIELDS)).collect()
    assert {(r.url, r.page_id, r.record_type, r.refers_to) for r in odd} == {("a", None, "revisit", 4), ("b", 4, "response", None), ("c", None, "response", None)}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == found and len(rows) == len(found)


def test_filters_and_foreign_archives(spark, scratch):
    write_archives(spark.createDataFrame(ODD_PAGES, FIELDS), scratch).collect()
    # Members as other tools write them, without the length of the member.
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        for i in range(3):
            file.write(gzip.compress(record_bytes({"WARC-Type": "request" if i else "response", "WARC-Target-URI": f"t{i}"}, b"body" * i * 100_000)))
    records = read_archives(spark, scratch)
    assert records.count() == len(ODD_PAGES) + 3
    assert sorted(r.payload_length for r in records.filter("record_type = 'request'").collect()) == [400_000, 800_000]
    assert records.filter(F.col("target_uri").isin("t1", "c") & (F.col("payload_length") > 5)).count() == 2
    assert records.filter("refers_to is null and record_type = 'revisit'").count() == 0


def test_empty_tables(spark):
    pages = spark.createDataFrame([], FIELDS)
    assert archived_pages(pages).collect() == []
    assert extract_pages(pages).collect() == []


PAGE = """<!DOCTYPE html><html><head><title>Not text</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><p>The site's long header, with a sentence, and more.</p></header><nav><ul><li><a href="/a">Home</a></li><li>News</li></ul></nav>
<div class="cookie-notice">We use cookies, as all sites do, to know you better.</div><div id="content"><h1>Title &amp; more</h1>
<p>First  <b>bold</b>\ttext, with a comma.<p>Second &lt;p&gt; text<br>goes on.</p><ul><li>One<li>Two</ul><form><p>Sign up, now!</p></form>
<p>Of.</p></div><aside>Beside, the point.</aside><div class="comments"><p>I was here first, said a reader, at length.</p></div><footer>&copy; 2020, us.</footer>"""


def test_main_text():
    assert main_text(PAGE).split("\n") == ["Title & more", "First bold text, with a comma.", "Second <p> text goes on.", "One", "Two", "Of."]
    assert main_text("") == main_text("<nav>a</nav><!-- open") == ""
    assert main_text("Just words, no tags") == "Just words, no tags"
    assert main_text("<p>Before,</p><svg-icon></svg-icon><p>after.</p>") == "Before,\nafter."
    assert main_text("<p>Text.</p>" + "<svg " * 200_000) == "Text."


def test_reader_comments_go():
    article = "<article><p>An article, with a sentence.</p><p>And another one, as long.</p></article>"
    for name in ("user-comments", "comment-thread"):
        assert "I say" not in main_text(f'<body>{article}<div class="{name}"><p>First, I say.</p></div></body>')


def test_no_paragraph_is_the_whole_article():
    long = "A long paragraph, with many words. " * 40
    page = f"<body><div><h1>Title</h1><p>First, a short one.</p><p>{long}</p><p>Last, another.</p></div></body>"
    assert main_text(page).split("\n") == ["Title", "First, a short one.", long.strip(), "Last, another."]
    page = f"<body><div><div><p>The lead, in short.</p></div><div><p>{long}</p><p>{long}</p></div></div></body>"
    assert main_text(page).split("\n") == ["The lead, in short.", long.strip(), long.strip()]
    page = f"<body><p>Outside.</p><article><p>{long}</p></article><article><p>Second, short.</p></article></body>"
    assert "Second, short." in main_text(page)


def test_names_that_only_contain_a_boilerplate_word():
    body = """<h2 id="social-effects">Social effects</h2><p>They are many, it is said.</p><section id="related-work"><p>Others wrote, too.</p></section>"""
    text = ["Social effects", "They are many, it is said.", "Others wrote, too."]
    assert main_text(f'<div class="layout has-sidebar"><article>{body}</article></div>').split("\n") == text
    aside = '<div class="site-footer">Ours, since 1999.</div><div class="box comments">First, I say.</div>'
    assert main_text(f'<div class="header"><div>{body}</div>{aside}</div>').split("\n") == text
    assert main_text('<div class="ad">Much longer than the article, by far.</div><article><p>Short.</p></article>') == "Short."


def test_odd_pages(spark):
    rows = [*ODD_PAGES, ODD_PAGES[0], (11, None, "<div>" * 3000 + "deep, text"), (12, None, "a < b <c")]
    found = extract_pages(spark.createDataFrame(rows, FIELDS).withColumn("text", F.lit(1))).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert {r.page_id: r.text for r in found}[11] == "deep, text"
