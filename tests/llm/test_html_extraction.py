"""Tests for main text extraction, using synthetic pages not seen during training."""

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.support.comparing import rows
from trueup.llm.html_blocks import parse
from trueup.llm.html_examples import LayoutGenerator
from trueup.llm.html_extraction import fit_block_labeller, with_main_text
from trueup.llm.lstm import ForwardPass, init_weights
from trueup.llm.queries import page_texts
from trueup.llm.tables import read_corpus_table

PAGES_SCHEMA = "page_id long, html string"

FIRST_PARAGRAPH = "The river rose by two metres overnight, and the lower town was cleared before dawn."
SECOND_PARAGRAPH = "Engineers expect the water to fall again by the end of the week."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
MAIN = f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
NAV_LINKS = (
    "<a href=/>Home</a> <a href=/n>News</a> <a href=/s>Sport</a> <a href=/c>Contact</a>"
)
USER_COMMENT = "I have lived by that river for forty years, and never seen anything like it before."
ARTICLE = f"<article>{BODY}</article>"
THREAD = f"<div><p>{USER_COMMENT}</p></div>" * 400

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{NAV_LINKS}</nav></header><main><article>{BODY}</article>
        <aside><h3>More</h3><p>{USER_COMMENT}</p></aside></main><footer><p>Imprint</p></footer>""",
    "named": f"""<body class=has-sidebar><div id=menu>{NAV_LINKS}</div><div class="cookie-notice">
        <p>{USER_COMMENT}</p><button>OK</button></div><div id=content>{BODY}</div>
        <div class=sidebar><p>{USER_COMMENT}</p></div><div id=footer>Imprint</div>""",
    "comments": f"""<article>{BODY}<section id=comments><h2>2 comments</h2>
        <article class=comment><p>{USER_COMMENT}</p></article><div class=comment>{USER_COMMENT}</div>
        <form><label>Name</label><input><textarea>Say more</textarea></form></section></article>""",
    "interrupted": f"""<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad banner">{USER_COMMENT}</div><p>{SECOND_PARAGRAPH}</p><footer>{NAV_LINKS}</footer></article>""",
    "unnamed": f"<div class=x7>{NAV_LINKS}</div><div class=k2>{BODY}</div><div>{NAV_LINKS}</div>",
    "bare": BODY,
    "wrapped": f"""<div class="page has-sidebar no-ads"><nav>{NAV_LINKS}</nav><article>{BODY}</article>
        <div class=sidebar><p>{USER_COMMENT}</p></div></div>""",
    "tagged": f"""<nav>{NAV_LINKS}</nav><article class="post category-legal tag-social">{BODY}</article>
        <div id=comments><p>{USER_COMMENT}</p></div>""",
    "posted back": f"""<body><form id=page><div id=menu>{NAV_LINKS}</div><div id=content>{BODY}</div>
        <div class=newsletter><p>{USER_COMMENT}</p></div><div id=footer>Imprint</div></form>""",
    "framed": f"""<nav>{NAV_LINKS}</nav><div class=content-sidebar-wrap><main>{BODY}</main>
        <div class=sidebar><p>{USER_COMMENT}</p></div></div><footer>Imprint</footer>""",
    "icons": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH[:14]}<svg><title>Up</title><path d=M0/></svg>
        {FIRST_PARAGRAPH[14:]}<p>{SECOND_PARAGRAPH}</p><video src=a.mp4>This video cannot be played.</video>""",
    "inline adverts": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><span class=advert>{USER_COMMENT}</span>
        <p><span class=share>{SECOND_PARAGRAPH[:9]}</span><span>{SECOND_PARAGRAPH[9:]}</span></p>
        <ins class=adslot>Buy now</ins><object data=a.pdf>This cannot be shown.</object>""",
    "nameless parts": f"""<div class=x1><p>{USER_COMMENT}</p></div><main>{ARTICLE}<section>
        <h2>Readers</h2><p>{USER_COMMENT}</p><p>{USER_COMMENT}</p></section></main><div>Imprint</div>""",
    "nameless threads": f"<div>{THREAD}</div>{ARTICLE}<div>{THREAD}</div>",
    "thread after main": f"<main>{BODY}</main><div>{THREAD}</div>",
    "glued names": f"""<div id=topnav>{NAV_LINKS}</div><div class=cookiebar><p>{USER_COMMENT}</p></div>
        <div id=maincontent>{BODY}<div class=adbox>{USER_COMMENT}</div></div>
        <ol class=commentlist><li><p>{USER_COMMENT}</p></ol><div id=pagefooter><p>Imprint</p></div>""",
    "teasers": f"""<main>{ARTICLE}<section><article><h2><a href=/1>Another story</a></h2>
        <p>{USER_COMMENT}</p></article></section></main>""",
    "title above": f"""<nav>{NAV_LINKS}</nav><main><h1>Flood</h1>
        <article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article></main>""",
    "misleading names": f"""<header>{NAV_LINKS}</header><div class="layout sidebar-right">
        <article class=comments-open>{BODY}</article><aside>{USER_COMMENT}</aside></div>""",
    "harmless names": f"""<nav>{NAV_LINKS}</nav><div class="commentary overflow-hidden">
        <h1 id=legal-notice>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>""",
    "left open": f"<nav>{NAV_LINKS}<div class=ad>{USER_COMMENT}{ARTICLE}<footer>Imprint",
    "unquoted": f"<article>{BODY}<form action=/search/><p>{USER_COMMENT}</p></form></article>",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(read_corpus_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&eacute",
            ["ab c d", "<e> &amp; éé"],
        ),
        (
            '<title>t</title><script>"</p>x"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<p title='a > b'>1 < 2 <3</div></p><ul><li>x<li>y</ul>z<hr>w",
            ["1 < 2 <3", *"xyzw"],
        ),
        ("a<script>never closed", ["a"]),
        (f"a &#{'9' * 5000}; <a href='", ["a \ufffd"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert parse(html).blocks == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/ ='\"&#;a", "<p", "</", "<!--", "<script", "div", "<li>"])
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    page = parse("".join(fragments))
    assert all(block == " ".join(block.split()) != "" for block in page.blocks)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1])
    weights = {
        name: np.float64(values) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(7, 3))
    logit_grads = rng.normal(size=7)
    weight_grads, input_grads = ForwardPass(weights, inputs, lengths).gradients(
        logit_grads
    )
    for values, gradient in (
        (inputs, input_grads),
        *((weights[x], weight_grads[x]) for x in weights),
    ):
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, lengths).logits @ logit_grads
            values[index] += 1e-7
            delta = (
                ForwardPass(weights, inputs, lengths).logits @ logit_grads - baseline
            )
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_lstm_is_bidirectional_and_isolates_sequences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 3])
    weights = init_weights(3, 4, rng)
    inputs = rng.normal(size=(10, 3))
    baseline = ForwardPass(weights, inputs, lengths).logits
    inputs[4] += 1
    assert np.flatnonzero(
        ForwardPass(weights, inputs, lengths).logits != baseline
    ).tolist() == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, name):
    assert labeller.main_texts(pa.array([LAYOUTS[name].encode()])).to_pylist() == [MAIN]


@pytest.mark.parametrize(
    "container", ["form", "div class=comments", "div class=cookie-notice"]
)
def test_boilerplate_only_page_returns_empty_text(labeller, container):
    html = f"<body><{container}><h2>Have your say</h2><p>{USER_COMMENT}</p><button>Send</button>"
    assert labeller.main_texts(pa.array([html.encode()])).to_pylist() == [""]


@pytest.mark.parametrize("container", ["body", "div", "div class=content", "main"])
def test_extracts_long_untitled_article_in_full(labeller, container):
    paragraphs = [generate_text(seed, 30) for seed in range(500)]
    html = (
        f"<nav>{NAV_LINKS}</nav><{container}><p>{'<p>'.join(paragraphs)}<footer>Imprint"
    )
    assert labeller.main_texts(pa.array([html.encode()])).to_pylist() == [
        "\n\n".join(paragraphs)
    ]


def test_accuracy_on_unseen_generated_pages(labeller):
    generator = LayoutGenerator(
        [generate_text(seed, 60) for seed in range(50)], seed=99
    )
    pages, labels = zip(*(generator.example() for _ in range(300)), strict=True)
    assert (
        np.concatenate(labeller.labels(pages)) == np.concatenate(labels)
    ).mean() > 0.985


def test_handles_edge_case_pages(labeller, table):
    paragraphs = [generate_text(seed, 30) for seed in range(20_000)]
    long_html = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint"
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS}": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        long_html: "\n\n".join(paragraphs),
    }
    cases["<div>" * 50_000 + f"<article>{BODY}"] = MAIN
    pages_df = with_conflicting_columns(
        table([*enumerate(cases)] * 2, PAGES_SCHEMA), "text"
    )
    actual = rows(with_main_text(pages_df, labeller), "page_id", "text")
    assert actual == sorted([*enumerate(cases.values())] * 2)
    assert labeller.main_texts(pa.array([b""])).to_pylist() == [""]


def test_trains_on_generated_layouts_when_input_is_empty(table):
    empty_df = table([], PAGES_SCHEMA)
    labeller = fit_block_labeller(empty_df)
    assert rows(with_main_text(empty_df, labeller)) == []
    assert labeller.main_texts(
        pa.array([LAYOUTS["semantic"].encode()])
    ).to_pylist() == [MAIN]


def test_extracts_every_article_in_large_sample(spark, large_sample_dir):
    def extract_article(html):
        parts = re.search("<article>(.*)</article>", html, re.DOTALL)[1].split("<p>")
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = rows(read_corpus_table(spark, large_sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert rows(page_texts(spark, large_sample_dir)) == expected
