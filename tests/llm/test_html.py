"""Tests for main-text extraction on holdout pages and for its CRF against brute force. All pages are synthetic."""

import html
import random
import re
from functools import partial
from itertools import compress, pairwise, product

import numpy as np
import pytest

from quotebars.llm.crf import Chain, ChainModel, fit_chain_model
from quotebars.llm.html_blocks import block_features, extract_leaf_blocks
from quotebars.llm.html_layouts import generate_synthetic_pages
from quotebars.llm.html_text import (
    extract_main_text,
    fit_extractor,
    build_weakly_labelled_pages,
)
from quotebars.llm.queries import page_texts
from quotebars.llm.tables import read_corpus_table
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text

ARTICLE_PARAGRAPHS = [
    generate_text(1, 6),
    generate_text(2, 70),
    "Short.",
    generate_text(3, 90),
    generate_text(4, 40),
]
TITLE = f"<h1>{ARTICLE_PARAGRAPHS[0]}</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS[1:])
LINKS = "<a href=/>Home</a> | <a href=/news>All the news</a>"
NOTE = generate_text(5, 15)
RANT = generate_text(6, 400)


def create_pages_df(spark, sources):
    rows = [
        {"page_id": page_id, "html": source, "text": "extra"}
        for page_id, source in enumerate(sources)
    ]
    return make_df(spark, "page_id bigint, html string, text string", rows)


def extract_texts(spark, sources, model):
    return [
        text
        for _, text in sorted(
            collect_rows(extract_main_text(create_pages_df(spark, sources), model))
        )
    ]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_extractor(
        build_weakly_labelled_pages(read_corpus_table(spark, data_dir, "pages"))
    )


def score_label_sequence(model, chain, labels):
    emission_score = sum(
        model.weights[name]
        for names in compress(chain.features, labels)
        for name in names
    )
    transitions = zip(chain.steps, pairwise(labels), strict=True)
    return emission_score + sum(
        model.transitions[kind][prev][curr] for kind, (prev, curr) in transitions
    )


def test_training_minimizes_loss_and_viterbi_matches_brute_force():
    rng = random.Random(1)
    random_bits = partial(rng.choices, (0, 1))
    chains = [
        Chain(
            [rng.sample("abcd", 2) for _ in range(n)],
            random_bits(k=n - 1),
            random_bits(k=n),
        )
        for n in (1, 2, 6, 3, 6, 5, 4)
    ]

    def enumerate_scores(model, chain):
        return [
            score_label_sequence(model, chain, labels)
            for labels in product((0, 1), repeat=len(chain.labels))
        ]

    def loss(params):
        model = ChainModel(
            dict(zip("abcd", params, strict=False)), params[4:].reshape(2, 2, 2)
        )
        nll = sum(
            np.logaddexp.reduce(enumerate_scores(model, chain))
            - score_label_sequence(model, chain, chain.labels)
            for chain in chains
        )
        return nll + 0.25 * params @ params

    fitted = fit_chain_model(chains, step_kinds=2, ridge=0.5)
    fitted_params = np.concatenate(
        [list(fitted.weights.values()), np.ravel(fitted.transitions)]
    )
    assert all(
        loss(fitted_params + sign * step) > loss(fitted_params)
        for step in np.eye(12) / 100
        for sign in (1, -1)
    )
    for chain in chains:
        decoded = fitted.viterbi(chain.features, chain.steps)
        assert score_label_sequence(fitted, chain, decoded) == pytest.approx(
            max(enumerate_scores(fitted, chain))
        )


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;&#233;\n d<br>e<p> f",
            ["a &amp; bc é d e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p>a",
            ["a"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</span></p></div></div>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p>a <span hidden>x<span>y</span>z</span>b</p><div style='display: none'><p>x</div>",
            ["a b"],
        ),
        ("<div>a<br>b<br> <br/>c</div>", ["a b", "c"]),
        ("<![odd[ x ]]><p>1 < 2", ["1 < 2"]),
    ],
)
def test_extracts_leaf_blocks(source, texts):
    assert [block.text for block in extract_leaf_blocks(source)] == texts


def test_malformed_markup_does_not_raise():
    fragments = "< </ > /> <! <![ ]]> <!-- --> <? & &# &#x ; ' = a p li td br div h1 article script svg hidden class".split()
    rng = random.Random(2)
    for _ in range(3_000):
        blocks = extract_leaf_blocks(
            "".join(rng.choices([*fragments, " ", "<div>", "</p>", "9" * 5_000], k=30))
        )
        assert len(block_features(blocks)) == len(blocks)


def test_page_texts_match_article_content(spark, data_root):
    expected, data_dir = [], f"{data_root}/sf0.1"
    for page_id, url, source in collect_rows(
        read_corpus_table(spark, data_dir, "pages")
    ):
        fragments = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(collect_rows(page_texts(spark, data_dir)), expected)


def test_generalizes_to_unseen_layouts(spark, model):
    body_with_ad = BODY.replace(
        "<p>Short", f"<div class='ad-slot'>{NOTE}</div><aside>{NOTE}</aside><p>Short"
    )
    sources = [
        f"<header><h1>Site</h1>{LINKS}</header><main>{TITLE}{BODY}</main><aside><p>{RANT}</aside><footer>{NOTE}",
        f"<div id=cookieBar>{NOTE}</div><article><header>{TITLE}</header>{body_with_ad}<footer>{NOTE}</footer></article>",
        f"<div class=post>{TITLE}{BODY}</div><div id=comments><h3>Comments</h3><div class=c><p>{RANT}</p></div></div>",
        f"<article>{TITLE}{BODY}<section class=comments><article><p>{RANT}</p></article></section></article>",
        f"<div class=x1>{LINKS}</div><div class=x2>{TITLE}{BODY}</div><div class=x3>&copy; {NOTE}</div>",
        f"<div>{TITLE}{BODY}</div><div><h3>2 Comments</h3><div><p>{RANT}</div><div><p>{RANT}</div></div>",
        f"<div>{LINKS}</div><div>{TITLE}{BODY.replace('p>', 'div>')}</div><div>&copy; {NOTE}</div>",
        f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>&copy; {NOTE}</table>",
        f"<body class=has-sidebar><nav>{LINKS}</nav>{TITLE}{BODY}<form><p>{NOTE}<button>Go</button></form>",
        f"<div class='wrap with-sidebar'><div class=entry-content>{TITLE}{BODY}</div><div class=sidebar>{RANT}</div>",
    ]
    assert extract_texts(spark, sources, model) == [
        "\n".join(ARTICLE_PARAGRAPHS)
    ] * len(sources)


def test_accuracy_on_synthetic_holdout_pages(spark, model):
    sources, expected = zip(*generate_synthetic_pages(300, seed=7), strict=True)
    actual, expected = (
        set("\n".join(texts).split("\n"))
        for texts in (extract_texts(spark, sources, model), expected)
    )
    assert len(actual & expected) / len(actual | expected) > 0.98


def test_handles_edge_case_pages_and_empty_input(spark, model):
    nested_page = "<div>" * 5_000 + f"<article>{BODY}"
    long_page = f"<article>{BODY * 2_000}"
    sources = [
        None,
        "",
        "<",
        f"<nav>{LINKS}</nav><footer>{NOTE}</footer>",
        RANT,
        nested_page,
        nested_page,
        long_page,
    ]
    body = "\n".join(ARTICLE_PARAGRAPHS[1:])
    texts = extract_texts(spark, sources, model)
    assert texts[:2] + texts[3:] == [
        "",
        "",
        "",
        RANT,
        body,
        body,
        "\n".join([body] * 2_000),
    ]
    assert (
        extract_texts(
            spark,
            [],
            fit_extractor(
                build_weakly_labelled_pages(create_pages_df(spark, []), starters=20)
            ),
        )
        == []
    )
