"""Test leaf block parsing, the CRF against brute-force enumeration, and main text extraction on unseen pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from formbook.errors import InputError
from formbook.llm.chain_crf import ChainCrf, LabelledSequences, negative_log_likelihood
from formbook.llm.html_blocks import parse_page
from formbook.llm.main_text import extract_main_text, extract_page_text, train_extractor
from formbook.llm.queries import page_main_text
from formbook.llm.starter_pages import generate_page, generate_synthetic_pages
from tests.llm.sample_pages import PAGES
from tests.support import assert_same_rows, make_table, read_rows


def extract_block_texts(page):
    return [block.text for block in parse_page(page).blocks]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n &amp;&#x41;&nbsp;&lt;p&gt;<p>d", ["a bc &A <p>", "d"]),
        ("<div>a<p>b</p>c</div>", ["a", "b", "c"]),
        (
            '<script>"</p>x"</script><style>p{}</style><!-- <p>x --><title>x</title><p title="a>b">y',
            ["y"],
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<div hidden><div>x</div>x</div><p style="display: none">x<p>a<svg><title>x</title></svg>b',
            ["ab"],
        ),
        ("<div><select><option>x</div>a</span></p>b", ["a", "b"]),
        ("<![if x]><p>a<![weird[ b ]]>", ["a"]),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_leaf_blocks(page, blocks):
    assert extract_block_texts(page) == blocks


def test_likelihood_gradient_and_viterbi_match_brute_force():
    rng, lengths = np.random.default_rng(0), [1, 5, 3]
    weights = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2, 2))
    edges = rng.integers(2, size=9)
    labels = rng.integers(2, size=9)
    sequences = LabelledSequences(
        list("abcdefghi"), np.arange(9), np.arange(9), edges, labels, np.array(lengths)
    )
    crf = ChainCrf(dict(zip("abcdefghi", weights.tolist())), transitions.tolist())

    def score_path(indices, path):
        return (
            weights[indices] @ path
            + transitions[edges[indices[1:]], path[:-1], path[1:]].sum()
        )

    expected_loss = 0
    for indices in np.split(np.arange(9), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(indices))))
        scores = [score_path(indices, path) for path in paths]
        expected_loss += np.logaddexp.reduce(scores) - score_path(
            indices, labels[indices]
        )
        assert crf.decode(
            ["abcdefghi"[index] for index in indices], edges[indices]
        ) == list(paths[np.argmax(scores)])

    loss, gradient = negative_log_likelihood(sequences, weights, transitions)
    perturbed_losses = [
        negative_log_likelihood(
            sequences, weights + step[:9], transitions + step[9:].reshape(2, 2, 2)
        )[0]
        for step in 1e-6 * np.eye(17)
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_hand_written_layouts(model, name):
    expected = [
        text for text in extract_block_texts(PAGES[name]) if text.startswith("KEEP")
    ]
    assert extract_page_text(PAGES[name], model) == "\n".join(expected)


def test_accuracy_on_held_out_pages(model):
    pages = [generate_page(f"held out {i}") for i in range(150)]
    actual = {
        line for page, _ in pages for line in extract_page_text(page, model).split("\n")
    }
    expected = {line for _, main_text in pages for line in main_text.split("\n")}
    assert len(actual & expected) / len(actual | expected) > 0.97


def test_handles_edge_cases_and_empty_input(spark, model):
    long_page = "<article>" + "<p>Again and again." * 5000
    rows = [
        (None, "old"),
        ("", None),
        ("<", "old"),
        (long_page, None),
        (long_page, None),
    ]
    long_text = "\n".join(["Again and again."] * 5000)
    pages = make_table(spark, rows, "html string, text string")
    assert_same_rows(
        extract_main_text(pages, model).select("text"),
        [("",), ("",), ("<",), (long_text,), (long_text,)],
    )
    assert extract_main_text(pages.limit(0), model).isEmpty()
    with pytest.raises(InputError, match="no labelled page"):
        train_extractor(
            make_table(spark, [(None, None)], "html string, main_text string")
        )


def test_query_extracts_article_from_every_page(spark, small_dir):
    def extract_article(page):
        parts = re.split(
            "</?p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = read_rows(small_dir, "pages")
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert_same_rows(page_main_text(spark, small_dir), expected)
