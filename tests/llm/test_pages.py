"""Web archive round trips and main text of pages, over small pages made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from pomona.llm import warc, wrappers
from pomona.session import work_dir

SCHEMA = "page_id long, url string, html string, host string, text string, digest string, row int"


def _page(title: str, paragraphs: list[str], notice: str = "All rights reserved by the site") -> str:
    blocks = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (
        "<!doctype html><html><head><title>Site</title><style>p{}</style></head><body>"
        "<div class='top'><a href='/'>Home</a></div><nav><ul><li><a href='/a'>News</a><li><a href='/b'>Sport</a></ul></nav>"
        f"<div class='wrap'><h1>{title}</h1>{blocks}<div class='x1'>{notice}</div></div>"
        "<div class='comments'><p>First!</p></div><script>var a = '<p>no</p>';</script><footer>Imprint</footer></body></html>"
    )


def _paragraphs(k: int) -> list[str]:
    return [f"Story {k} part {j} with some words &amp; signs &#8364;{k}" for j in range(2 + k % 3)]


ROWS = [
    *((k, f"http://www.example.org/{k}", _page(f"Title {k}", _paragraphs(k))) for k in range(12)),
    (50, "http://other.example.org/x", _page("Title 3", _paragraphs(3))),
    (51, "http://other.example.org/x", _page("Title 3", _paragraphs(3))),
    (49, None, _page("Title 3", _paragraphs(3))),
    (60, "not a url", "<p>tiny</p>"), (61, "http://a.example", "<p>tiny</p>"),
    (62, "http://a.example", None), (63, "http://a.example", ""), (64, "http://a.example", "plain é text\n\n <b>bold</b>"),
    (65, "http://a.example", "<div>" * 3000 + "deep" + "</div>" * 2000 + "<p"),
    (None, "http://a.example\r\nX: y", "<p>no id</p>"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*row, "h", "t", "d", 1) for row in ROWS], SCHEMA).repartition(3)


def test_archive_round_trip(spark, pages):
    path = work_dir(spark, "test-archive")
    warc.write_archive(pages, path, date="2024-01-01T00:00:00Z")
    first = {}
    for page, _, source in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        first.setdefault(source, page)
    expected = Counter()
    for page, _, source in ROWS:
        data = (source or "").encode()
        revisit = len(data) >= 100 and first[source] != page
        expected[page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[source] if revisit else None, True] += 1
    assert Counter(map(tuple, warc.read_archive(spark, path).collect())) == expected
    records = warc.read_records(spark, path).collect()
    assert Counter((r.page, r.url, bytes(r.payload).decode()) for r in records) == Counter((p, u, h or "") for p, u, h in ROWS)
    for r in records:
        header, http = r.header.split("\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
        size = len(http.encode()) + (0 if r.record_type == "revisit" else len(r.payload))
        assert int(fields["Content-Length"]) == size and fields["WARC-Type"] == r.record_type and "X" not in fields
    assert spark.read.parquet(f"{path}/payloads").count() == len({h or "" for _, _, h in ROWS})


def test_exported_records_follow_each_other(spark, pages):
    path, target = work_dir(spark, "test-archive"), work_dir(spark, "test-warc")
    warc.write_archive(pages, path)
    warc.export_records(spark, path, target)
    text = "".join(r.value for r in spark.read.text(target, wholetext=True).collect())
    found = 0
    data = text.encode()
    while data:
        header, rest = data.split(b"\r\n\r\n", 1)
        size = int(header.rsplit(b"Content-Length: ", 1)[1])
        assert header.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        data, found = rest[size + 4 :], found + 1
    assert found == len(ROWS)


def test_main_text_leaves_out_what_the_host_repeats(pages):
    found = {r.page_id: r for r in wrappers.extract_main_text(pages).collect()}
    assert len(found) == len(ROWS)
    for k in range(12):
        story = [f"Story {k} part {j} with some words & signs €{k}" for j in range(2 + k % 3)]
        assert found[k].text == "\n".join([f"Title {k}", *story])
        assert found[k].n_chars == len(found[k].text)
    assert found[60].text == found[61].text == "tiny"
    assert found[62].text == found[63].text == "" and found[62].n_chars == 0
    assert found[64].text == "plain é text bold" and found[65].text == "deep"


@pytest.mark.parametrize("source", [
    "<div class='content-sidebar-wrap'><main><p>Story</p></main></div>",
    "<div class='content no-sidebar'><p>Story</p></div>",
    "<div class='sidebar'><article><p>Story</p></article></div><p>Other words that stand outside</p>",
    "<form id='page'><nav><a href='/'>Home</a></nav><p>Story</p></form>",
])
def test_elements_that_hold_the_content_stay(source):
    assert wrappers.main_text(source) == "Story"


COMMENTS = "".join(f"<p>Reader {k} has a lot more to say than the author</p>" for k in range(9))


@pytest.mark.parametrize("source", [
    "<main><p>Story</p><div class='comments'>{}</div></main>",
    "<article><p>Story</p><section id='comments'>{}</section></article>",
    "<div><div class='text'><p>Story</p></div><div class='comment-list'><article class='comment'>{}</article></div></div>",
    "<div class='text'><p>Story</p></div><ol class='user-comments'><li>{}</ol>",
])
def test_comments_go_even_if_they_are_longer(source):
    assert wrappers.main_text(source.format(COMMENTS)) == "Story"


@pytest.mark.parametrize("name", ["cookie-banner", "top-nav", "ad-slot", "related_posts", "ad-slot-12", "newsletter-box"])
def test_furniture_with_composed_names_goes(name):
    assert wrappers.main_text(f"<div class='{name}'><p>Other</p></div><div><p>A story of some length</p></div>") == "A story of some length"


def test_a_teaser_does_not_replace_the_article():
    source = "<div class='text'><h1>Title</h1><p>A story of some length</p></div><article class='teaser'><p>Read on</p></article>"
    assert wrappers.main_text(source) == "Title\nA story of some length"


def test_templates_decide_where_names_say_nothing(spark):
    page = "<div class='a'><p>Story {0} is told here</p></div><div class='b'><p>Printed on recycled paper</p></div>"
    rows = [(k, f"http://plain.example/{k}", page.format(k)) for k in range(9)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Story {r.page_id} is told here" for r in found)
    assert wrappers.main_text(rows[0][2]) == "Story 0 is told here\nPrinted on recycled paper"


def test_sections_of_an_article_stay_and_its_furniture_goes():
    source = (
        "<article><div class='header'><h1>Title</h1></div><p>A first part that is long enough</p><section id='social-impact'><p>Impact</p></section>"
        "<h2 id='related'>Related work</h2><p>Earlier</p><div class='share'>Share this</div>"
        "<section class='comments'><article>First!</article></section></article>"
    )
    assert wrappers.main_text(source).split("\n") == ["Title", "A first part that is long enough", "Impact", "Related work", "Earlier"]


@pytest.mark.parametrize("source", [
    "<head><title>T</title><body><article><p>Story</p><p>End</p></article>",
    "<head><meta charset=utf-8><title>T <!-- </title><p>Story</p><p>End</p>",
    "<head><title>T<body><p>Story</p><p>End</p>",
    "<p>Story</p><object data='x'><p>End</p>",
    "<p>Story</p><audio src='x'><p>End</p><audio>No sound</audio>",
    "<p>Story</p><select><option>A<option>B<p>End</p>",
    "<p>Story</p><button><p>End</p><button>Send</button>",
    "<p>Story <svg><path d=''/><title>x</title></svg></p><svg/><p>End</p><script>var a = '<p>no</p>'",
])
def test_missing_end_tags_hide_no_text(source):
    assert wrappers.main_text(source) == "Story\nEnd"


def test_texts_of_copies_and_of_articles_are_no_template(spark):
    listed = "<div><h1>A recipe</h1><p>First {}</p><ul><li>one</li><li>two</li></ul><p>Only here</p></div>"
    pages = [(k, f"http://big.example/{k}", listed.format(k)) for k in range(6)]
    pages += [(k, f"http://big.example/{k}", f"<div><h1>Other {k}</h1><p>Words {k}</p></div>") for k in range(6, 20)]
    pages += [(k, f"http://copied.example/{k}", listed.format(min(k, 36))) for k in range(36, 46)]
    pages += [(k, f"http://copied.example/{k}", f"<div><h1>Other {k}</h1><p>Words {k}</p></div>") for k in range(46, 48)]
    article = "<article><h1>Title {0}</h1><p>Words {0}</p><ul><li>x</li></ul><p>Serve warm</p></article>"
    pages += [(k, f"http://small.example/{k}", article.format(k)) for k in range(20, 30)]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"A recipe\nFirst {min(k, 36)}\none\ntwo\nOnly here" for k in (*range(6), *range(36, 46)))
    assert all(found[k] == f"Title {k}\nWords {k}\nx\nServe warm" for k in range(20, 30))


def test_empty_tables(spark, pages):
    nothing = spark.createDataFrame([], SCHEMA)
    assert wrappers.extract_main_text(nothing).count() == 0
    path = work_dir(spark, "test-archive")
    warc.write_archive(nothing, path)
    assert warc.read_archive(spark, path).count() == 0


def test_alignment_makes_slots_optional_parts_and_groups():
    read = lambda source: wrappers._as_wrapper(wrappers.read_page(source))
    merged = wrappers.merge_wrappers(map(read, ("<h1>A</h1><p>same</p>", "<h1>B</h1><ul><li>x</li><li>y</li></ul><p>same</p>")))
    h1, ul, p = merged[4]
    assert h1[4][0][4] is None and p[4][0][4] == "same"  # a slot, and a fixed text
    assert ul[2] and ul[4][0][3]  # optional, with a repeated item
