"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from collections import Counter
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.llm.block_features import EDGE_KINDS, extract_block_features
from formbook.llm.chain_crf import ChainCrf, LabelledSequences
from formbook.llm.html_blocks import Page, parse_page

EXAMPLE_TYPE = pa.struct(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "edges": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)


def train_extractor(labelled_pages: DataFrame, max_pages: int = 2000) -> ChainCrf:
    """Train a CRF on up to `max_pages` distinct rows of `labelled_pages` (``html``, ``main_text``), sampled by hash.

    ``main_text`` has one line per article block, or is null if the page has none. Pages without text are skipped.
    Raises `InputError` if no sampled page contains text.
    """
    require_columns(
        labelled_pages, ["html", "main_text"], "the table of labelled pages"
    )

    @F.arrow_udf(
        "features array<array<string>>, edges array<int>, labels array<boolean>"
    )
    def build_examples(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        pages = zip(map(parse_page, htmls.to_pylist()), main_texts.to_pylist())
        return pa.array(
            [
                (*extract_block_features(page), label_blocks(page, main_text))
                for page, main_text in pages
            ],
            EXAMPLE_TYPE,
        )

    pages = labelled_pages.select(
        "html", "main_text", F.xxhash64("html", "main_text").alias("draw")
    )
    sampled_hashes = pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    examples = (
        pages.join(F.broadcast(sampled_hashes), "draw")
        .dropDuplicates(["draw"])
        .select("draw", build_examples("html", "main_text").alias("example"))
        .select("draw", "example.*")
        .toArrow()
        .sort_by("draw")
    )
    return ChainCrf.fit(_build_sequences(examples), len(EDGE_KINDS))


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks that `model` classifies as article content, one per line.

    Null pages and pages without an article produce an empty string. Malformed HTML is parsed on a best-effort basis.
    Each row is parsed independently and in full, without a shuffle. An existing ``text`` column is overwritten and
    other columns are preserved. Empty input produces empty output.
    """
    require_columns(pages, ["html"], "the page table")

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), model) for html in htmls], pa.string()
        )

    return pages.withColumn("text", extract("html"))


def extract_page_text(html: str | None, model: ChainCrf) -> str:
    page = parse_page(html)
    return "\n".join(
        block.text
        for block in compress(page.blocks, model.decode(*extract_block_features(page)))
    )


def label_blocks(page: Page, main_text: str | None) -> list[bool]:
    """Flag blocks that match lines of `main_text`. Later duplicates match first, since menus repeat the title."""
    remaining_counts = Counter(
        " ".join(line.split()) for line in (main_text or "").split("\n")
    )
    labels = []
    for block in reversed(page.blocks):
        labels.append(remaining_counts[block.text] > 0)
        remaining_counts[block.text] -= 1
    return labels[::-1]


def _build_sequences(examples: pa.Table) -> LabelledSequences:
    blocks = examples["features"].combine_chunks().flatten()
    if not len(blocks):
        raise InputError("no labelled page holds any text")
    features = blocks.flatten().dictionary_encode()
    lengths = pc.list_value_length(examples["labels"]).to_numpy()
    return LabelledSequences(
        feature_names=features.dictionary.to_pylist(),
        features=features.indices.to_numpy().astype("int64"),
        feature_items=pc.list_parent_indices(blocks).to_numpy(),
        edges=pc.list_flatten(examples["edges"]).to_numpy(),
        labels=pc.list_flatten(examples["labels"]).to_numpy(),
        lengths=lengths[lengths > 0],
    )
