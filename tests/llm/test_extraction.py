"""Tests for main text extraction. All pages are synthetic; some are deliberately malformed."""

from __future__ import annotations

import random
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitledger.llm.extraction import (
    PRIOR_WEIGHTS,
    best_region,
    extract_main_text,
    fit_weights,
    label_by_article_element,
    extract_page_text,
)
from pitledger.llm.queries import page_main_texts, read_table
from tests.llm.corpus import random_text, with_colliding_columns
from tests.support.tables import collect_by_key, create_df, tuples

LAYOUTS = {
    "semantic": """<header><h1>{few}</h1><nav>{menu}</nav></header><main><article>{title}{top}
        <div class="inline-ad">{some}</div>{rest}<footer>{few}</footer></article>
        <section id="comments"><article><p>{many}</p></article><form><label>{few}</label></form>
        </section></main><aside><p>{some}</p></aside><footer>{some}</footer>""",
    "classes": """<div id="header">{few}<ul class="menu">{menu}</ul></div>
        <div class="cookieNotice">{some}</div><div class="wrap has-sidebar"><div class="post">
        {title}<div class="post-body">{top}<script>var p = "</div>";</script>{rest}</div></div>
        <div class="comment"><p>{many}</p></div><div class="sidebar"><p>{some}</p></div></div>
        <div class="site-footer">{some}</div>""",
    "unmarked": """<div class="x1"><div>{few}</div><ul>{menu}</ul></div><div class="x2">
        <div class="x3">{title}{top}{rest}</div><div class="x4"><div><b>{few}</b><p>{some}</p></div>
        <div><b>{few}</b><p>{some}</p></div></div></div>
        <div class="x5"><ul>{menu}</ul><p>{some}</p></div>""",
    "unmarked comments": """<div><div>{title}{top}{rest}</div><div><h2>{few}</h2>"""
    + "<div><p>{few}</p><p>{some} {some} {some}</p></div>" * 30,
    "article among long texts": """<div><p>{some} {some}</p></div>{title}<article>{top}{rest}
        </article><section>"""
    + "<article><p>{some} {some} {some} {some} {some} {some}</p></article>" * 9,
    "split": """<div>{some}</div><div class="q">{title}{top}</div><div class="promo">{some}</div>
        <div class="q">{rest}</div><div class="r"><p>{some} {some}</p></div>""",
    "sections": """<div><p>{some}</p></div><main>{title}<section>{top}</section>
        <section id="second">{rest}</section></main><div><p>{some}</p></div>""",
    "table": """<form action="/"><table><tr><td>{few}<tr><td><ul>{menu}</ul><td>{title}{top}{rest}
        <td><ul>{menu}</ul><tr><td>{few}</table></form>""",
    "flat": "<div>{menu}</div>{title}{top}{rest}<div>{menu}</div><div><p>{some}</p></div>",
    "topics that sound like furniture": """<nav>{menu}</nav><article>{title}
        <section class="related-work"><section id="discussion">{top}</section></section>
        <section id="social-impact">{rest}</section></article><div id="discussion">{many}</div>""",
    "open for comments": """<nav>{menu}</nav>{title}<article class="post comments-open">{top}{rest}
        <div class="comments-area"><p>{many}</p></div></article><footer>{some}</footer>""",
    "furniture within the article": """<article>{title}<ul class="share-buttons">{menu}{menu}</ul>
        <section id="navigation">{top}</section><div class="cookie-notice">{some}</div>{rest}
        <form><label>{few}</label></form><video>{few}</video></article>""",
    "inserts": """<body style="display:none"><div>{title}<form><label>{few}</label></form>{top}
        <div class="ad-slot">{menu}{menu}{menu}</div><aside><p>{many}</p></aside>{rest}</div>""",
}


def random_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Generate a random page and return its HTML and expected main text."""
    title, first, link, item, cell, last = (
        random_text(rng, n) for n in (5, 90, 2, 2, 1, 60)
    )
    html = layout.format(
        title=f"<h1>{title}</h1>",
        top=f"<p>{first}\n  <a href='/x?a>b'>{link}</a>.</p><ul><li>{item}<li>{item}</ul>",
        rest=f"<table><tr><td>{cell}</td></tr></table><p><em>{last}</em></p><p>Fin</p>",
        menu="".join(
            f'<li><a href="/{n}">{random_text(rng, 2)}</a></li>' for n in range(6)
        ),
        few=random_text(rng, 3),
        some=random_text(rng, 20),
        many=random_text(rng, 400),
    )
    blocks = [title, f"{first} {link}.", item, item, cell, last, "Fin"]
    return f"<html><head><title>{title}</title></head><body>{html}</body>", "\n\n".join(
        blocks
    )


def extract(spark, pages, weights=PRIOR_WEIGHTS) -> list[str]:
    pages_df = create_df(spark, list(enumerate(pages)), "page_id long, html string")
    return [text for _, text in tuples(extract_main_text(pages_df, weights))]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[best_region(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.fixture(scope="module")
def learned(spark, samples) -> dict[str, float]:
    pages_df = read_table(spark, str(samples / "sf0.01"), "pages")
    return fit_weights(label_by_article_element(pages_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_learned_weights_generalise_to_unseen_layouts(spark, learned, layout):
    rng = random.Random(2)
    pages, texts = zip(
        *(random_page(rng, LAYOUTS[layout]) for _ in range(5)), strict=True
    )
    assert extract(spark, pages, learned) == list(texts)


@pytest.mark.parametrize("post", ["article", "div"])
@pytest.mark.parametrize(
    "wrapper", ["div class=content-sidebar-wrap", "div id=sidebar", "form"]
)
def test_keeps_article_inside_boilerplate_wrapper(learned, wrapper, post):
    rng = random.Random(5)
    title, body, other = (random_text(rng, size) for size in (5, 80, 150))
    html = f"""<header><h1>Site</h1></header><{wrapper}><{post}><h2>{title}</h2><p>{body}</p>
        </{post}><aside>{other}</aside></{wrapper.split()[0]}><footer>{other}</footer>"""
    assert (
        extract_page_text(html)
        == extract_page_text(html, learned)
        == f"{title}\n\n{body}"
    )


@pytest.mark.parametrize(
    "post",
    [
        "<article><h1>{}</h1><p>{}</p></article>",
        "<div><h1>{}</h1><p>{}</p></div>",
        "<div><h2>{}</h2><p>{}</p></div>",
        "<div><h2>{}</h2><div><p>{}</p></div></div>",
        "<h1>{}</h1><div><p>{}</p></div>",
        "<h1>{}</h1><p>{}</p>",
    ],
)
def test_prefers_short_post_to_longer_unmarked_comment(learned, post):
    rng = random.Random(6)
    title, body, comment = (random_text(rng, size) for size in (5, 80, 200))
    html = f"<body>{post.format(title, body)}<div><p>{comment}</p></div></body>"
    assert (
        extract_page_text(html)
        == extract_page_text(html, learned)
        == f"{title}\n\n{body}"
    )


@pytest.mark.parametrize("words", [15, 16, 60, 300])
def test_keeps_headline_regardless_of_lead_paragraph_length(learned, words):
    rng = random.Random(7)
    blocks = [random_text(rng, size) for size in (5, words, 200)]
    html = "<nav><a href=/>Home</a></nav><h1>{}</h1><p>{}</p><article><p>{}</p></article><footer>x"
    assert extract_page_text(html.format(*blocks), learned) == "\n\n".join(blocks)


def test_fit_weights_learns_css_class_features(spark):
    rng, labels, texts = random.Random(8), [], []
    for _ in range(40):
        body, recipe, comment = (random_text(rng, size) for size in (80, 30, 60))
        content = f"<p>{body}</p><p class=cookies>{recipe}</p>"
        labels.append(
            (f"<article>{content}<p class=leserbrief>{comment}</p></article>", content)
        )
        texts.append((f"{body}\n\n{recipe}", comment))
    weights = fit_weights(
        create_df(spark, labels[:30], "html string, content_html string")
    )
    for (html, _), (text, comment) in zip(labels[30:], texts[30:], strict=True):
        assert (
            comment in extract_page_text(html)
            and extract_page_text(html, weights) == text
        )


def test_sample_pages_keep_boilerplate_without_best_region(
    spark, samples, learned, monkeypatch
):
    pages = (
        read_table(spark, str(samples / "sf0.01"), "pages")
        .toArrow()["html"]
        .to_pylist()
    )
    texts = [extract_page_text(html, learned) for html in pages]
    monkeypatch.setattr(
        "pitledger.llm.extraction.best_region", lambda scores: slice(None)
    )
    monkeypatch.setattr("pitledger.llm.extraction._LEAST_TOTAL", -1e9)
    for html, text in zip(pages, texts, strict=True):
        before, matched, after = extract_page_text(html, learned).rpartition(text)
        assert before and matched and after


def test_words_score_positive_and_tags_negative(learned):
    assert learned != PRIOR_WEIGHTS
    assert all(
        (weight < 0) == feature.startswith("<") for feature, weight in learned.items()
    )


def test_fit_weights_corrects_prior_weights(spark):
    rng = random.Random(3)
    bodies = [random_text(rng, 80) for _ in range(60)]
    pages = [
        f"<div><p>{body}</p></div><address>{random_text(rng, 60)}</address>"
        for body in bodies
    ]
    labels = [
        (html, f"<p>{body}</p>") for html, body in zip(pages, bodies, strict=True)
    ]
    invalid_labels = [(None, None), ("<p>a</p>", "elsewhere"), ("<p>a</p>", "")]
    weights = fit_weights(
        create_df(
            spark, labels[:50] + invalid_labels, "html string, content_html string"
        )
    )
    assert extract(spark, pages[50:]) != bodies[50:]
    assert extract(spark, pages[50:], weights) == bodies[50:]


def test_handles_malformed_and_empty_pages(spark):
    expected = {
        None: "",
        "": "",
        "<nav>Home</nav><footer>Imprint</footer>": "",
        "<div><a href=/>Home</a> | <a href=/a>About</a></div>": "",
        "just  words": "just words",
        "<P>a &amp;lt; b&nbsp;&#233;&#x1F600; &am 1 < 2": "a &lt; b é😀 &am 1 < 2",
        "a<BR>b<br> <br>c": "a b\n\nc",
        "<article>un<b>bro</b>ken<!-- <p>gone</p> --></span></div>next": "unbroken\n\nnext",
        "<p class=ad>buy<p>kept<p hidden>no<p style='display: none'>no": "kept",
        "<pre><span class='comment'># why</span></pre>": "# why",
        "<p>before<script>never closed <p>": "before",
        '<p>before<a href="never closed': "before",
        "<p>&#" + "9" * 5000 + "; &#000000000065;": "� A",
    }
    assert extract(spark, expected) == list(expected.values())


def test_preserves_word_order_in_random_tag_soup(spark):
    rng = random.Random(4)
    tags = "html body main article section div p h1 td tr li a b br svg nav form header".split()
    templates = ["<{}>", "</{}>", "<{} class=ad>", "<{} href='x'/>"]
    fragments = [template.format(tag) for tag in tags for template in templates]
    fragments += ["<", ">", '"', "<!--", "-->", "<script>", "</script>"]
    pages = [
        "".join(
            rng.choice([f" {n} ", *rng.sample(fragments, 2)])
            for n in range(rng.randrange(60))
        )
        for _ in range(3000)
    ]
    for text in extract(spark, pages):
        numbers = list(map(int, re.findall(r"\b\d+\b", text)))
        assert numbers == sorted(set(numbers))
        assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_very_long_and_deeply_nested_pages(spark):
    long_page = "<article>" + "<p>three more words</p>" * 50_000
    pages = [long_page, "<div><b>" * 30_000 + "deep" + "</i>" * 30_000, "<a " * 200_000]
    assert extract(spark, pages) == [
        "\n\n".join(["three more words"] * 50_000),
        "deep",
        "",
    ]


def test_preserves_extra_columns_and_duplicate_rows(spark):
    pages_df = create_df(spark, [(None, "<p>a</p>")] * 2, "url string, html string")
    result_df = extract_main_text(
        with_colliding_columns(pages_df).withColumn("text", F.lit("old"))
    )
    assert (
        tuples(result_df.select("url", "score", "text")) == [(None, "extra", "a")] * 2
    )


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    folder = str(samples / "sf0.01")
    actual = collect_by_key(page_main_texts(spark, folder), "page_id")
    for page_id, row in collect_by_key(
        read_table(spark, folder, "pages"), "page_id"
    ).items():
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert (actual[page_id]["text"], actual[page_id]["n_chars"]) == (
            text,
            len(text),
        )
