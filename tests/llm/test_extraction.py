"""Tests for HTML main text extraction. All pages are synthetic."""

import time

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from martsmith.llm import extraction, jobs
from martsmith.llm.html_blocks import BlockReader
from martsmith.llm.page_layouts import LayoutGenerator
from martsmith.llm.recurrent import BiLstm
from tests.llm.corpora import prose
from tests.support import make_df, sample_data

ARTICLE_BLOCKS = [
    prose(seed, num_words) for seed, num_words in enumerate([6, 70, 4, 120])
]
NAVIGATION_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/b'>Shop</a></ul>"
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1><p>{ARTICLE_BLOCKS[1]}<p>{ARTICLE_BLOCKS[2]}<p>{ARTICLE_BLOCKS[3]}"
COMMENTS_HTML = "".join(
    f"<div class='comment'><b>ann</b><p>{prose(seed, 90)}</p></div>"
    for seed in (11, 12, 13)
)


@pytest.fixture(scope="module")
def labeller(spark) -> BiLstm:
    return extraction.fit(jobs.read(spark, sample_data("sf0.001"), "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a<b>b</b>c<br>d\n\t e</p><P>&amp;lt; &#233;&eacute; &nosuch;",
            ["abc d e", "&lt; éé &nosuch;"],
        ),
        (
            "<title>t</title><script>if (a<b) x='</p>'</script><style>p{}</style>x<!-- <p>y -->z",
            ["xz"],
        ),
        (
            "<div title='a>b'>1 < 2<div hidden>no<p>no</div>3<svg/><svg><g>no</g></svg>4</span></div>",
            ["1 < 2", "34"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d<p style='display: none'>no<p>e<!-- open",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<svg><title/><style/></svg><p>a<script src='x'/>b<script a='/>'>no</script></p>c",
            ["ab", "c"],
        ),
        (
            "<p>a<span hidden><span>no</span>no</span>b<a style='DISPLAY:NONE'>no</a> <i class='none'>c</i>",
            ["ab c"],
        ),
        (
            "<p>a<span hidden>no</p>b<p>c<b hidden>no<p>d<i hidden/>e",
            ["a", "b", "c", "de"],
        ),
        (
            "<p>a <video><source src='x'><p>no</video>b<picture><img></picture>c <ruby>d</ruby>e",
            ["a bc de"],
        ),
        ("&#" + "9" * 5000 + ";", ["�"]),
        (
            "<p>un<x-tip>known</x-tip> <i class='search'>a</i>b<ins class='ad'>buy</ins>c",
            ["unknown ab", "buy", "c"],
        ),
        ("", []),
    ],
)
def test_block_reader_extracts_visible_text(page, texts):
    assert [block.text for block in BlockReader().read(page)] == texts


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "</b></div>",
        "<a b='",
        "<",
        "<!--",
        "<script>",
        '<p x="',
        "<title /",
        "<b hidden><p>",
    ],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    BlockReader().read(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        [weights.astype(float) for weights in BiLstm.untrained(3, 4, 2, rng).parameters]
    )
    inputs = rng.standard_normal((8, 3))
    offsets = np.array([0, 2, 2, 7, 8])
    labels = rng.integers(0, 2, 8)

    def compute_loss() -> float:
        return np.logaddexp(0, -(2 * labels - 1) * model.logits(inputs, offsets)).mean()

    for weights, gradient in zip(
        model.parameters, model.gradients(inputs, offsets, labels)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{NAVIGATION_HTML}</header><main><article>{ARTICLE_HTML}</article><section id='comments'>{COMMENTS_HTML}"
        f"</section></main><aside><p>{prose(7, 80)}</aside><footer>© site</footer>",
        f"<div id='cookieNotice'><p>{prose(8, 30)}</p><button>OK</button></div><div class='top-nav'>{NAVIGATION_HTML}</div>"
        f"<div class='wrap'><div class='post-body'>{ARTICLE_HTML}</div><div class='sidebar'>{prose(9, 60)}</div></div>",
        f"<div>{NAVIGATION_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAVIGATION_HTML}</div><div>All rights reserved</div>",
        f"<article><h1>{ARTICLE_BLOCKS[0]}</h1><p>{ARTICLE_BLOCKS[1]}</p><div class='ad'>{prose(3, 20)}</div><p>{ARTICLE_BLOCKS[2]}<p>{ARTICLE_BLOCKS[3]}"
        "</p><form><label>Your mail</label><input><button>Send</button></form></article>",
    ],
)
def test_extracts_article_from_unseen_templates(labeller, page):
    assert extraction.extract_main_texts([page], labeller) == [" ".join(ARTICLE_BLOCKS)]


@pytest.mark.parametrize(
    "element", ["ins class='ad advert'", "span class='sponsored'", "site-footer"]
)
def test_removes_trailing_inline_ads(labeller, element):
    ads = (
        f"<{element}>{prose(seed, 3 + 2 * seed)}</{element.split()[0]}>"
        for seed in range(20)
    )
    pages = [
        f"<nav>{NAVIGATION_HTML}</nav><article>{ARTICLE_HTML}</p>{ad}</article>"
        for ad in ads
    ]
    assert set(extraction.extract_main_texts(pages, labeller)) == {
        " ".join(ARTICLE_BLOCKS)
    }


def test_large_script_padding_does_not_change_model(spark):
    pages = jobs.read(spark, sample_data("sf0.001"), "pages")
    padded = pages.withColumn(
        "html", concat(lit(f"<script>{'x' * 150_000}</script>"), "html")
    )
    expected, actual = (
        extraction.fit(df, "page_id", layouts=20, steps=5).parameters
        for df in (pages, padded)
    )
    assert all(map(np.array_equal, expected, actual))


def test_forward_pass_matches_stepwise_reference():
    def run_lstm(gate_weights: np.ndarray, embeddings: np.ndarray) -> list[np.ndarray]:
        hidden_states, cell = [np.zeros(2)], np.zeros(2)
        for vector in embeddings:
            *gate_logits, candidate = np.split(
                np.concatenate([vector, hidden_states[-1], [1]]) @ gate_weights, 4
            )
            forget_gate, input_gate, output_gate = 1 / (
                1 + np.exp(-np.array(gate_logits))
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden_states.append(output_gate * np.tanh(cell))
        return hidden_states[1:]

    rng = np.random.default_rng(0)
    model = BiLstm.untrained(3, 4, 2, rng)
    inputs = rng.standard_normal((8, 3))
    expected = []
    w_dense, w_forward, w_backward, w_output = model.parameters
    for page in np.split(inputs, [2, 7]):
        embeddings = np.maximum(page @ w_dense[:-1] + w_dense[-1], 0)
        features = zip(
            embeddings,
            run_lstm(w_forward, embeddings),
            run_lstm(w_backward, embeddings[::-1])[::-1],
        )
        expected += [
            np.concatenate([*parts, [1]]) @ w_output[:, 0] for parts in features
        ]
    assert model.logits(inputs, np.array([0, 2, 7, 8])) == pytest.approx(expected)


def test_labeller_accuracy_on_held_out_layouts(labeller):
    generator = LayoutGenerator(prose(0, 5000, "bb").split(), seed=99)
    pages, articles = zip(*(generator.page() for _ in range(200)))
    page_blocks = [BlockReader().read(page) for page in pages]
    labels = [
        block.text in article
        for blocks, article in zip(page_blocks, articles)
        for block in blocks
    ]
    assert (
        (labeller.logits(*extraction.featurize_blocks(page_blocks)) > 0) == labels
    ).mean() > 0.97


def test_handles_null_empty_duplicate_and_very_long_pages(spark, labeller):
    long_page = f"<nav>{NAVIGATION_HTML}</nav><article>{f'<p>{ARTICLE_BLOCKS[1]}' * 5000}</article>"
    pages = make_df(
        spark,
        "id int, html string",
        list(enumerate([None, "", "<p></p>", long_page, long_page])),
    )
    actual = (
        pages.select(
            "id", extraction.extract_main_text(col("html"), labeller).alias("text")
        )
        .orderBy("id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        *[" ".join([ARTICLE_BLOCKS[1]] * 5000)] * 2,
    ]


def test_trains_labeller_on_empty_table(spark):
    labeller = extraction.fit(
        make_df(spark, "html string, text string", []), layouts=200, steps=100
    )
    assert extraction.extract_main_texts(
        [f"<nav>{NAVIGATION_HTML}</nav><article>{ARTICLE_HTML}"], labeller
    ) == [" ".join(ARTICLE_BLOCKS)]
