"""Extract the main text of web pages by sequence labeling of their HTML blocks.

A bidirectional LSTM reads each page's leaf blocks as tag-path and hashed-word features, so every block is classified
in the context of the whole page (based on Leonhardt, Anand and Khosla, 2020).
"""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martsmith.llm import html_blocks
from martsmith.llm.arrays import (
    Adam,
    Words,
    hashes,
    row_histograms,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from martsmith.llm.frames import make_text_udf, sample_by_hash, sanitize_text
from martsmith.llm.html_blocks import PATH_BITS, Block, BlockReader, path_bits
from martsmith.llm.page_layouts import LayoutGenerator
from martsmith.llm.recurrent import BiLstm

_WORD_BUCKETS = 32
_EMBEDDING, _HIDDEN = 48, 16
_PAGES_PER_BATCH = 32
_LEARNING_RATE = 0.01
_CONTENT_MASK = path_bits(html_blocks.CONTENT_TAGS)
_BOILERPLATE_MASK = path_bits(
    [tag for tag in html_blocks.BOILERPLATE_TAGS if tag != "header"],
    html_blocks.BOILERPLATE_WORDS,
)
_HEADER_MASK = path_bits(["header"])
_FILLER_WORDS = "lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore.".split()


def fit(
    pages: DataFrame,
    drawn_by: str = "html",
    max_pages: int = 200,
    max_blocks: int = 300,
    layouts: int = 1500,
    steps: int = 400,
) -> BiLstm:
    """Train on up to ``max_pages`` pages, hash-sampled by ``drawn_by``, and ``layouts`` synthetic pages of their text.

    No manual labeling is needed: sampled pages are labeled from their article markup, and synthetic pages have known
    labels. Each page is parsed in full, whatever its size, and contributes at most ``max_blocks`` evenly spaced blocks
    and ``20 * max_blocks`` words. If there are no input pages, the synthetic pages use placeholder text.
    """

    def build_examples(texts: pa.Array) -> dict[str, tuple]:
        batch_examples = [
            _build_training_example(BlockReader().read(page), max_blocks)
            for page in texts.to_pylist()
        ]
        return dict(zip(("vectors", "labels", "prose"), zip(*batch_examples)))

    example_col = make_text_udf(
        build_examples, "vectors binary, labels array<boolean>, prose string"
    )(sanitize_text("html"))
    sampled = sample_by_hash(pages, max_pages, col(drawn_by), example_col).to_pylist()
    examples = [
        (
            np.frombuffer(zlib.decompress(page["vectors"]), np.float32).reshape(
                len(page["labels"]), -1
            ),
            page["labels"],
        )
        for page in sampled
        if any(page["labels"])
    ]
    generator = LayoutGenerator(
        [word for page in sampled for word in page["prose"].split()] or _FILLER_WORDS,
        seed=0,
    )
    reader = BlockReader()
    synthetic_pages = (generator.page() for _ in range(layouts))
    parsed_pages = [
        (blocks, article)
        for page, article in synthetic_pages
        if (blocks := reader.read(page))
    ]
    features, offsets = featurize_blocks([blocks for blocks, _ in parsed_pages])
    labels = (
        [block.text in article for block in blocks] for blocks, article in parsed_pages
    )
    return _train([*examples, *zip(np.split(features, offsets[1:-1]), labels)], steps)


def extract_main_text(page: Column, model: BiLstm) -> Column:
    """Join the article's blocks with spaces in page order, with HTML entities decoded and whitespace collapsed.

    Every block is classified, regardless of page length. Null or empty pages and pages without an article return an
    empty string. Malformed HTML is parsed on a best-effort basis. Duplicate rows get the same result.
    """

    def extract_batch(pages: pa.Array) -> dict[str, list[str]]:
        return {"text": extract_main_texts(pages.to_pylist(), model)}

    return make_text_udf(extract_batch, "text string")(sanitize_text(page))["text"]


def extract_main_texts(pages: list[str], model: BiLstm) -> list[str]:
    reader = BlockReader()
    parsed_pages = [reader.read(page) for page in pages]
    if not any(parsed_pages):
        return [""] * len(pages)
    features, offsets = featurize_blocks(parsed_pages)
    predictions = np.split(model.logits(features, offsets) > 0, offsets[1:-1])
    return [
        " ".join(block.text for block, is_content in zip(*page) if is_content)
        for page in zip(parsed_pages, predictions)
    ]


def featurize_blocks(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-block features (tag path, leaf element, hashed words, size, link density, DOM position) and page offsets."""
    offsets = sizes_to_offsets([len(blocks) for blocks in pages])
    texts, paths, leaves, depths, parents, link_densities = zip(
        *(block for blocks in pages for block in blocks)
    )
    words = Words.of(pc.utf8_lower(pa.array(texts, pa.large_string())))
    buckets = (hashes(words.vocabulary) % np.uint64(_WORD_BUCKETS)).astype(np.int64)[
        words.ids
    ]
    sizes = np.maximum(words.counts, 1)
    page_ids = offsets_to_segment_ids(offsets)

    parent_ids = np.unique(page_ids << 32 | np.array(parents), return_inverse=True)[1]
    non_link_words = sizes * (1 - np.array(link_densities))
    page_non_link_words = np.bincount(page_ids, non_link_words)[page_ids] + 1
    is_same_page = np.diff(page_ids, prepend=-1) == 0
    layout_features = [
        np.log(sizes) / 3,
        link_densities,
        np.bincount(parent_ids, non_link_words)[parent_ids] / page_non_link_words,
        non_link_words / page_non_link_words,
        is_same_page & (np.diff(parent_ids, prepend=-1) == 0),
        is_same_page * np.diff(depths, prepend=0).clip(-3, 3) / 3,
    ]
    hashed_words = (
        row_histograms(words.texts, buckets, (len(texts), _WORD_BUCKETS))
        / sizes[:, None]
    )
    return (
        np.hstack(
            [
                _unpack_path_bits(paths),
                _unpack_path_bits(leaves),
                hashed_words,
                np.column_stack(layout_features),
            ],
            dtype=np.float32,
        ),
        offsets,
    )


def _unpack_path_bits(bitmasks: tuple[int, ...]) -> np.ndarray:
    num_bytes = -(-PATH_BITS // 8)
    packed = np.frombuffer(
        b"".join(bitmask.to_bytes(num_bytes, "little") for bitmask in bitmasks),
        np.uint8,
    )
    return np.unpackbits(
        packed.reshape(-1, num_bytes), axis=1, count=PATH_BITS, bitorder="little"
    )


def _is_content_block(block: Block) -> bool:
    is_menu = block.path & _HEADER_MASK and block.link_share > 0.5
    return (
        bool(block.path & _CONTENT_MASK)
        and not block.path & _BOILERPLATE_MASK
        and not is_menu
    )


def _build_training_example(
    blocks: list[Block], max_blocks: int
) -> tuple[bytes, list[bool], str]:
    """Return features (compressed because they are sparse) and labels for sampled blocks, plus a text excerpt."""
    if not blocks:
        return b"", [], ""
    sample_indices = np.unique(
        np.linspace(0, len(blocks) - 1, max_blocks).round().astype(int)
    )
    words = (word for block in blocks for word in block.text.split())
    labels = [_is_content_block(blocks[index]) for index in sample_indices]
    features = zlib.compress(featurize_blocks([blocks])[0][sample_indices].tobytes())
    return features, labels, " ".join(itertools.islice(words, 20 * max_blocks))


def _train(examples: list[tuple[np.ndarray, list[bool]]], steps: int) -> BiLstm:
    features = np.vstack([page for page, _ in examples])
    offsets = sizes_to_offsets([len(page) for page, _ in examples])
    labels = np.concatenate([labels for _, labels in examples]).astype(np.float32)
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    model = BiLstm.untrained(features.shape[1], _EMBEDDING, _HIDDEN, rng)
    optimizer = Adam(model.parameters)
    # Batch pages of similar length together, because the longest page determines the cost of a step.
    length_order = np.argsort(lengths, kind="stable")
    for step in range(steps):
        sampled_ranks = rng.normal(
            rng.uniform(0, len(examples)), len(examples) / 8, _PAGES_PER_BATCH
        )
        batch_indices = length_order[
            sampled_ranks.astype(int).clip(0, len(examples) - 1)
        ]
        row_ids = ranges(offsets[batch_indices], lengths[batch_indices])
        gradients = model.gradients(
            features[row_ids], sizes_to_offsets(lengths[batch_indices]), labels[row_ids]
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return model
