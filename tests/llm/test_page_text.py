"""Main text of pages: invented pages of several layouts, and exact marginals."""

from __future__ import annotations

import html
import itertools
import re
import time
from math import exp

import pytest

from tidemark.llm import page_text as pt

WORDS = "The river was high that spring and the ferry stayed on the other side for a week. "
LAYOUTS = {
    "article": "<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{0}<p><b>{0}</article><footer>Imprint</footer>",
    "div": "<div id='header'>Site</div><div class='menu'><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div>"
    "<div class='post-content'><h1>Title</h1><p>{0}</p><p>{0}</p></div><div class='sidebar'><p>{0}</p></div>",
    "main": "<header>Site</header><div class=cookie-notice>We use cookies.</div><main><h1>Title</h1><p>{0}</p>"
    "<div class='ad'>Buy!</div><form><label>Mail</label><input></form><p>{0}</p>"
    "<section id=comments><p>{0}</p></section></main><aside>{0}</aside>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(spark, sf001, layout):
    model = pt.fit_pages(spark.read.parquet(f"{sf001}/pages.parquet"))
    expected = f"Title {WORDS.strip()} {WORDS.strip()}"
    assert model.extract(LAYOUTS[layout].format(WORDS)) == expected


def test_marginals_match_all_assignments():
    model = pt._model({})
    elements = pt.parse("<div><p>some text</p><nav><a>x</a></nav></div><p class=ad>y")
    blocks = [e for n, e in enumerate(elements) if pt.owners(elements)[n] == n]
    assert [e.tag for e in elements if e not in blocks] == ["a"]
    own = [sum(model.looks.get(look, 0) for look in pt._looks(e, elements[e.parent] if n else None)) for n, e in enumerate(elements)]
    own = [0 if e.tag == "a" else odds for e, odds in zip(elements, own)]
    weights = {}
    for states in itertools.product([0, 1], repeat=len(elements)):
        # A link is content exactly if its block is.
        if any(e.tag == "a" and states[n] != states[e.parent] for n, e in enumerate(elements)):
            continue
        weight = 1.0
        for state, odds, element in zip(states, own, elements):
            parent = states[element.parent] if element.parent >= 0 else 0
            if element.tag == "a":
                continue
            yes = model.stays if parent else model.starts
            weight *= (yes if state else 1 - yes) * exp(odds * state)
        weights[states] = weight
    total = sum(weights.values())
    for number, chance in enumerate(model.content(elements)):
        assert chance == pytest.approx(sum(w for s, w in weights.items() if s[number]) / total)


def test_text_rules(spark):
    model = pt._model({})
    body = f"<article><p>a&amp;b&nbsp;<i>c</i>d&#8212;\n\t e<br>f <script>x<p></script><!-- <p>no -->g</p><p>{WORDS}"
    assert model.extract(body) == f"a&b cd— e f g {WORDS.strip()}"
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<"), (4, "u", "<div>" * 5000 + WORDS), (None, "u", body)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in pt.page_text(df, pt.fit_pages(df)).collect()}
    assert rows[1].text == rows[2].text == "" and rows[1].n_chars == 0
    assert rows[None].n_chars == len(rows[None].text) > 0
    assert pt.page_text(df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "script",
    [
        "for(var i=0;i<n;i++){f(i)}",
        "if(a<b)s='it\\'s'",
        "x<y // don't",
        "s='<!--'",
        "s='</scripts><p title=\"'",
    ],
)
def test_only_its_closing_tag_ends_a_script(script):
    # Invented scripts whose code looks like the start of a tag, a quoted value or a comment.
    page = f"<script>{script}</SCRIPT ><article><p>{WORDS}</p><script>{script}</script><p>{WORDS}</p></article>"
    assert pt._model({}).extract(page) == f"{WORDS}{WORDS}".strip()


def test_formulas_stay_and_unclosed_elements_end_with_their_parent():
    model = pt._model({})
    formula = f"<article><p>{WORDS}So <math><mi>x</mi></math> grows.</p></article>"
    assert model.extract(formula) == f"{WORDS}So x grows."
    for tag in ("svg", "select", "noscript", "template", "iframe"):
        page = f"<div><{tag}><b>no</div><article><p>{WORDS}<{tag}><p>no</p>no</{tag}>{WORDS}</p></article>"
        assert model.extract(page) == f"{WORDS}{WORDS}".strip()


@pytest.mark.parametrize(
    "part, text",
    [
        ("<p>See <a href=x>the ferry</a> now.</p>", "See the ferry now."),
        ("<p><a href=x>Only a link in this paragraph, and it is a long one</a></p>", "Only a link in this paragraph, and it is a long one"),
        ("<p class='social-history'>Of the village.</p>", "Of the village."),
        ("<h1 class='article-header'>The title</h1>", "The title"),
        ("<ul><li><a href=a>First source</a><li><a href=b>Second source</a><li><a href=c>Third</a></ul>", "First source Second source Third"),
    ],
)
def test_article_text_of_every_kind_stays(spark, sf001, part, text):
    # Invented parts of an article, between paragraphs and with things around them that go.
    page = f"<nav><a href=x>Home</a></nav><article><p>{WORDS}</p>{part}<div class=share-buttons><a>Post</a></div><p>{WORDS}</p></article>"
    for model in (pt._model({}), pt.fit_pages(spark.read.parquet(f"{sf001}/pages.parquet"))):
        assert model.extract(page) == f"{WORDS}{text} {WORDS}".strip()


def test_an_element_that_nothing_closes_hides_nothing():
    for tag in ("svg", "select", "noscript", "template", "iframe"):
        assert pt._model({}).extract(f"<body><{tag}><article><p>{WORDS}</p></article>") == WORDS.strip()


@pytest.mark.parametrize("piece", ['<a title="x ', "<a title='x \"> ", "<", "<b>", "<div>", "</i>", "<svg>", "<script>", "<!-- ", "<p '"])
def test_broken_pages_take_time_in_proportion(piece):
    # Invented pages that repeat one broken piece; several megabytes took hours when each looked to the end.
    begun = time.process_time()
    pt.parse(f"<b><div>{piece * (1_000_000 // len(piece))}</u>" + "</u>" * 50_000)
    assert time.process_time() - begun < 20


def test_every_sample_article_is_whole(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for row in pt.page_text_report(spark, sf001).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.S).group(1)
        text = re.sub("<(?!/?[bi]>)[^>]*>", " ", article)
        assert row.text == " ".join(html.unescape(re.sub("<[^>]*>", "", text)).split())
