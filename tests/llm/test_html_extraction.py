"""Test HTML block parsing, network gradients and text extraction on held-out pages."""

import html
import random
import re

import numpy as np
import pytest

from loadcast.llm import jobs
from loadcast.llm.block_labeller import BlockLabeller
from loadcast.llm.html_extraction import extract_main_text, train_labeller
from loadcast.llm.page_blocks import parse_leaf_blocks
from loadcast.llm.page_features import extract_page_features
from tests.llm.corpus import to_multiset, generate_text, table

PAGE_SCHEMA = "page_id long, html string"

# Synthetic sites. The last one has no markup hints to distinguish content from boilerplate.
PAGE_TEMPLATES = [
    "<header><p>{short}</header><nav>{menu}</nav><main><article>{article}<div class='ad-slot'>"
    "{short}</div></article><section id=comments><article><p>{long}</article></section></main>"
    "<aside><p>{long}</aside><footer><p>{short}</footer>",
    "<body class='has-sidebar'><div class=cookieNotice>{long}<button>OK</button></div><div id=top>"
    "{menu}</div><div class='entry'>{article}</div><div class=sidebar><p>{short}</div>"
    "<form><label>{short}</label></form><div class='comment'><p>{long}<p>{long}</div>",
    "<form id=page><table><tr><td>{menu}<td>{article}</table><div id=footer>{short}</div></form>",
    "<div>{menu}</div><div>{short}</div><div>{article}</div><div>{short}</div>",
]


def generate_page(rng, template):
    blocks = [
        generate_text(rng, 5),
        *(generate_text(rng, rng.randint(25, 90)) for _ in range(rng.randint(2, 7))),
    ]
    menu = "".join(
        f"<li><a href='/{n}'>{generate_text(rng, 1)}</a>"
        for n in range(rng.randint(3, 8))
    )
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    page = template.format(
        menu=f"<ul>{menu}</ul>",
        article=article,
        short=generate_text(rng, 7),
        long=generate_text(rng, 60),
    )
    return page, "\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>t</title><script>a='</p>'</SCRIPT ><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p> a\n<b>b</b>c&nbsp;&amp;lt; &#x41;&copy<br>d<p>e",
            ["a bc &lt; A©", "d", "e"],
        ),
        (
            "<p title='a>b'>1 < 2</p><div hidden><p>x</div><i style='display: none'>y</i>",
            ["1 < 2"],
        ),
        ("<b><p>a</b>b</p></span></div>c<a href='cut", ["ab", "c"]),
        ("<svg><text>x</text></svg>a<select><option>y</select>b<script>z", ["ab"]),
        ("<p hidden>x<p>a<ul><li hidden>y<li>b</ul>", ["a", "b"]),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="overlong reference"),
        pytest.param("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"], id="deep"),
    ],
)
def test_parses_leaf_blocks(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)[0]] == texts


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h2>Big news</h2><p>{text}</div><div><div><p>{other}<p>{other}</div></div>",
        "<div>{other}</div><div><div>Big news</div><div>{text}</div></div><div>{other}</div>",
        "<header><h1>Daily</h1></header><div><div class=post-header><h1>Big news</div><p>{text}",
        "<article><header><h1>Big news</header><p>{text}<ul><li><a href=/>Next</a></ul></article>",
    ],
)
def test_heuristics_detect_short_article_by_headline(layout):
    text = "a short article, made up like the rest of this page"
    source = "<title>Big news - Daily</title>" + layout.format(
        text=text, other="a comment " * 12
    )
    page = extract_page_features(*parse_leaf_blocks(source))
    content_blocks = [
        block
        for block, block_layout in zip(page.texts, page.layouts)
        if block_layout.is_content
    ]
    assert content_blocks == ["Big news", text]


def test_gradient_matches_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in BlockLabeller.untrained(3, 2, rng)]
    labeller = BlockLabeller(*(rng.normal(size=shape) for shape in shapes))
    inputs = rng.normal(size=(8, 3))
    offsets = np.array([0, 3, 3, 8])
    labels = rng.integers(2, size=8)
    losses, gradient = labeller.losses_and_gradient(inputs, offsets, labels)
    for weights, weight_grads in zip(labeller, gradient):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            perturbed_losses = labeller.losses_and_gradient(inputs, offsets, labels)[0]
            weights[index] -= 1e-6
            assert weight_grads[index] == pytest.approx(
                (perturbed_losses - losses).mean() / 1e-6, abs=1e-5
            )

    original_logits = labeller.logits(inputs, offsets)
    inputs[5] += 1
    assert (labeller.logits(inputs, offsets) != original_logits).tolist() == [
        False
    ] * 3 + [True] * 5


def test_generalizes_to_held_out_pages_including_site_without_markup_hints(spark):
    rng = random.Random(12)
    train_pages = [
        generate_page(rng, template)[0] for template in PAGE_TEMPLATES[:-1] * 30
    ]
    labeller = train_labeller(table(spark, enumerate(train_pages), PAGE_SCHEMA))
    held_out_pages = [generate_page(rng, template) for template in PAGE_TEMPLATES * 20]
    result_df = extract_main_text(
        table(spark, held_out_pages, "html string, expected string"), labeller
    )
    assert np.mean([row.text == row.expected for row in result_df.collect()]) >= 0.97


def test_edge_case_pages(spark):
    lines = [f"line {number}" for number in range(20_000)]
    long_page = (
        "<nav>menu</nav><article><p>" + "<p>".join(lines) + "</article><footer>end"
    )
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<nav><a href=/>only a menu</a></nav>", ""),
    ]
    cases += [(None, "plain text", "plain text"), *[(4, "<p>twice", "twice")] * 2]
    cases += [(5, long_page, "\n".join(lines)), (6, "<script>a", "")]
    pages_df = table(spark, [case[:2] for case in cases], PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS key"
    )
    result_df = extract_main_text(pages_df, train_labeller(pages_df))
    assert to_multiset(result_df.drop("key").collect()) == to_multiset(cases)


def test_empty_table(spark):
    pages_df = table(spark, [], PAGE_SCHEMA)
    assert extract_main_text(pages_df, train_labeller(pages_df)).collect() == []


def test_job_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_article_text(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = jobs.read_table(spark, medium_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, text := extract_article_text(p.html), len(text))
        for p in pages
    ]
    assert to_multiset(
        jobs.extract_articles(spark, medium_dir).collect()
    ) == to_multiset(expected)
