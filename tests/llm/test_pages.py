"""Main text of made-up web pages."""

import pytest

from caudal.llm import html_text

PAGES = "page_id long, url string, html string"


def extracted(spark, pages, **options):
    table = spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(pages)], PAGES)
    rows = sorted(html_text.extract_text(table, **options).collect())
    assert [r["page_id"] for r in rows] == list(range(len(pages))) and all(r["n_chars"] == len(r["text"]) for r in rows)
    return [r["text"] for r in rows]


MARKUP = [
    ("<div class='content no-sidebar'><article><p>Story</p></article></div>", "Story"),
    ("<article class='post comments-open'><p>Story</p></article>", "Story"),
    ("<article><h2 id='search-algorithms'>Search</h2><p class='related'>Related work</p></article>", "Search\n\nRelated work"),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p></article>", "So x=2 holds"),
    ("<article><p>One<script>var a = '<p>';</script> line<my-note> here</my-note></p></article>", "One line here"),
    ("<article><p>Story</p><div class='comments-area'><article class='comment'><p>No!</p></article></div></article>", "Story"),
    ("<body class='left-sidebar'><div id='sidebar'>Links</div><div class='SiteHeader'>Name</div><p>Story</p>", "Story"),
    ("<head><title>T</title><body><noscript><p>Enable scripts</noscript><p>Story &amp; more&nbsp;&#8212; end", "Story & more — end"),
    ("<div role='navigation'>Menu</div><div class='ad-box'>Buy</div><ul><li><p>One<li><p>Two</ul>", "One\n\nTwo"),
    ("<article></article><footer>Imprint</footer>", ""),
    ("Plain text without markup", "Plain text without markup"),
    ("<p>" + "<b>" * 300 + "deep", "deep"),
]


def test_markup_decides_only_where_it_is_certain(spark):
    assert extracted(spark, [(f"http://h{i}.example/", html) for i, (html, _) in enumerate(MARKUP)]) == [text for _, text in MARKUP]


SITE = ("<div class=top><span>The Daily</span></div><div class=story><h2>Title {0}</h2><p>Story {0}</p>{1}</div>"
        "<div class=end>All rights reserved</div>")
BOX = "<div class=box><h3>Read on</h3><p>Every day</p></div>"


@pytest.mark.parametrize("min_pages, template", [(3, False), (100, True)])
def test_template_texts_are_left_out(spark, min_pages, template):
    pages = [(f"http://site.example/{i}", SITE.format(i, BOX if i % 2 else "")) for i in range(12)]
    story = lambda i: [f"Title {i}", f"Story {i}"]
    around = lambda i: ["The Daily", *story(i), *(["Read on", "Every day"] if i % 2 else []), "All rights reserved"]
    assert extracted(spark, pages, min_pages=min_pages) == ["\n\n".join((around if template else story)(i)) for i in range(12)]


def test_repeated_texts_of_stories_stay(spark):
    # a line that some stories share has other occurrences than the elements around it
    pages = [(f"http://site.example/{i}", f"<div class=story><p>Story {i}</p>{'<p>To be continued</p>' * (i < 5)}</div>") for i in range(12)]
    copies = [(f"http://copy.example/{i}", "<div class=story><p>One story</p><p>under many addresses</p></div>") for i in range(12)]
    assert extracted(spark, pages + copies) == [
        f"Story {i}" + "\n\nTo be continued" * (i < 5) for i in range(12)] + ["One story\n\nunder many addresses"] * 12


def test_empty_and_odd_pages(spark):
    assert extracted(spark, [(None, None), ("x", ""), ("http://a.example", None), (None, "<p>A"), ("http://a.example", "</div><<p>")])[:4] == [
        "", "", "", "A"]
    assert html_text.extract_text(spark.createDataFrame([], PAGES)).count() == 0
    long = "word " * 200_000
    clashing = spark.createDataFrame([(1, "http://a.example", f"<p>{long}", "h", 3)] * 2, PAGES + ", host string, content int")
    assert [r["text"] for r in html_text.extract_text(clashing).collect()] == [long.strip()] * 2
