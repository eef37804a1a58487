"""All pages here are made up for the tests, by hand."""

import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from appgauge.llm.pages.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    main_texts,
)
from appgauge.llm.pages.features import DomForest
from appgauge.llm.pages.layouts import generate_synthetic_pages
from tests.llm.corpus import row_multiset, random_text, with_conflicting_columns
from tests.llm.site_pages import SITE_PAGES

A, B, C = (random_text(seed, n_words) for seed, n_words in enumerate((45, 70, 12)))
NOISE = random_text("noise", 22)
RANT = random_text("rant", 160)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
STORY = f"<h1>The title</h1><p>{A}</p><p>{B}</p><p>{C}</p>"

PAGES = {
    "semantic": f"""
        <header><h1><a href="/">Site</a></h1><p>{NOISE}</p><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header><h1>The title</h1></header><p>{A}</p><aside>{NOISE}</aside><p>{B}</p>
        <p>{C}</p><footer>{NOISE}</footer></article></main><aside><p>{RANT}</p></aside>""",
    "comments longer than the article": f"""
        <div id="page"><div class="post">{STORY}</div><div id="comments"><h3>3 replies</h3>
        {f'<div class="comment"><b>Ann</b><div class="content"><p>{RANT}</p></div></div>' * 3}""",
    "comments inside the article": f"""
        <article>{STORY}<section class="comments">
        <article><p>{RANT}</p></article></section></article>""",
    "things between the paragraphs": f"""
        <div class="cookie-banner"><p>{NOISE}</p><button>OK</button></div><div class="entry">
        <h1>The title</h1><p>{A}</p><div class="adSlot">{NOISE}</div><p>{B}</p>
        <form><p>{NOISE}</p><input></form><p>{C}</p><ul class="share">{LINKS}</ul></div>""",
    "a misleading wrapper": f"""
        <form id="f"><div class="layout has-sidebar"><div class="main">{STORY}</div>
        <div class="sidebar"><h2>About</h2><p>{NOISE}</p></div></div></form>""",
    "no names at all": f"""
        <div><ul>{LINKS}</ul></div><div><div>{STORY}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div>{NOISE}</div>""",
    "meaningless names and comments": f"""
        <div class="k1"><ul>{LINKS}</ul></div><div class="k2">{STORY}</div>
        <div class="k3"><h3>Said</h3>
        {f'<div class="k4"><a href="/u">Someone</a><p>{NOISE}</p></div>' * 4}</div>""",
    "a layout table": f"""
        <table><tr><td colspan=2>{NOISE}<tr><td><ul>{LINKS}</ul><td><h1>The title</h1>{A}<br><br>{B}
        <br><br>{C}<tr><td colspan=2>&copy; Site</table>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_text_blocks(html):
    return [text for text in DomForest([html]).texts if text]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&amp;&#x41;&lt;p&gt;</p>d<br>e",
            ["ab c &A<p>", "d", "e"],
        ),
        (f"a&#{'9' * 5000};&#xD800;", ["a\ufffd\ufffd"]),
        ('<P title="a > b">x<P>y</p></div>z', ["x", "y", "z"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            '<p>a<span hidden>b<span>c</span>d</span>e<div style="display: none"><p>f</div>',
            ["ae"],
        ),
        ("1 < 2 <svg/> and <button>Go</button>3 <script>never closed", ["1 < 2 and 3"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p>e <a hre", [*"abcde"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_into_text_blocks(html, expected):
    assert extract_text_blocks(html) == expected


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_hand_written_pages(model, name):
    (text,) = main_texts(model, pa.array([PAGES[name]])).to_pylist()
    assert text.split("\n") == ["The title", A, B, C]


def extract_article_lines(model, body):
    page = f"<main><article><h1>The title</h1>{body}</article></main>"
    return main_texts(model, pa.array([page]))[0].as_py().split("\n")[1:]


@pytest.mark.parametrize("anchor", ["history", "side-effects", "legal-history"])
def test_keeps_section_with_boilerplate_like_anchor(model, anchor):
    section = f'<section id="{anchor}"><h2>History</h2><p>{C}</p></section>'
    assert extract_article_lines(model, f"<p>{A}</p>{section}<p>{B}</p>") == [
        A,
        "History",
        C,
        B,
    ]


@pytest.mark.parametrize(
    "named", ["ins advertisement", "span ad", "b cookie-notice", "i comment"]
)
def test_removes_inline_boilerplate_without_splitting_block(model, named):
    boilerplate = '<{0} class="{1}">{2}</{0}>'.format(*named.split(), NOISE)
    assert extract_article_lines(
        model, f"<p>{A}</p>{boilerplate}<p>{B} {boilerplate} {C}</p>"
    ) == [A, f"{B} {C}"]


def test_formulas_and_unknown_elements_do_not_split_blocks(model):
    formula = (
        "<math><msup><mi>x</mi><mn>2</mn></msup><annotation>x^2</annotation></math>"
    )
    page = f"<article>{STORY}<p><x-term>So</x-term> {formula} is<o:p></o:p> {C}</p></article>"
    (text,) = main_texts(model, pa.array([page])).to_pylist()
    assert text.splitlines()[-1] == f"So x2 is {C}"


def test_extracts_main_text_from_common_site_markup(model):
    pages, expected = zip(*SITE_PAGES.values())
    actual = main_texts(model, pa.array(pages)).to_pylist()
    mismatches = [
        name
        for name, *texts in zip(SITE_PAGES, actual, expected)
        if len(set(texts)) > 1
    ]
    assert len(mismatches) <= 0.05 * len(pages), mismatches


def test_generalizes_to_unseen_layouts(spark, model):
    holdout_df = generate_synthetic_pages(
        spark, 500, first_seed=10**6
    ).withColumnRenamed("text", "wanted")
    assert extract_main_text(holdout_df, model).filter("text = wanted").count() >= 450


def test_extracts_article_element_from_sample_pages(spark, model, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    for page in extract_main_text(pages, model).collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        lines = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, lines))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), min_size=9, max_size=9))
def test_decode_finds_optimal_consistent_labeling(scores):
    forest = DomForest(["<div><p>a</p><p>b</p></div><ul><li>c</ul>"])
    log_odds = np.array(scores, float)
    masks = map(np.array, product([False, True], repeat=9))
    consistent_masks = [mask for mask in masks if mask[forest.parent][mask].all()]
    selected = decode(forest, log_odds)
    assert selected[forest.parent][selected].all()
    assert log_odds[selected].sum() == max(
        log_odds[mask].sum() for mask in consistent_masks
    )


HTML_FRAGMENTS = (
    '<p>|</p>|<div hidden>|</div>|<a href=|"|>|<|<td>|<!--|word |</h1>'.split("|")
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=4))
def test_batch_matches_per_page_extraction_on_malformed_html(model, pages):
    expected = [main_texts(model, pa.array([page]))[0].as_py() for page in pages]
    assert main_texts(model, pa.array(pages, pa.string())).to_pylist() == expected


def test_handles_edge_case_pages(spark, model):
    paragraphs = [random_text(seed, 30) for seed in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{LINKS}</ul></nav>", ""),
        (A, A),
        (A, A),
        (f"<article><p>{'<p>'.join(paragraphs)}", "\n".join(paragraphs)),
        (f"{'<div>' * 5000}<article>{STORY}", "\n".join(["The title", A, B, C])),
    ]
    pages = spark.createDataFrame(cases, "html string, wanted string")
    result = extract_main_text(
        with_conflicting_columns(pages).withColumn("text", lit("old")), model
    )
    assert row_multiset(result, "text") == row_multiset(result, "wanted")
    assert extract_main_text(pages.limit(0), model).collect() == []
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(pages.limit(0).toDF("html", "text"))
