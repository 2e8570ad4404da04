"""Extract the main content of web pages, removing boilerplate such as menus, ads and comments.

The result depends only on the page's full HTML, so duplicate rows produce the same text. Pages
that are null, empty or have no visible text produce an empty string.
"""

from __future__ import annotations

from itertools import chain, compress, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from panelcast.llm.block_labeller import BlockLabeller, BlockFeatures, fit_labeller
from panelcast.llm.columns import text_or_empty
from panelcast.llm.html_blocks import parse_blocks
from panelcast.llm.page_labels import LayoutGenerator, label_by_landmarks
from panelcast.llm.tasks import map_texts

_PLACEHOLDER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor. "
    * 8
)


def fit_extractor(
    pages_df: DataFrame,
    max_pages: int = 400,
    max_page_bytes: int = 100_000,
    n_layouts: int = 1_600,
) -> BlockLabeller:
    """Train a labeller on a sample of the ``html`` column and synthetic layouts of its text.

    The sample is the ``max_pages`` pages with the lowest hashes among those of at most
    ``max_page_bytes`` bytes. If it is empty, the synthetic layouts use placeholder text.
    """
    candidates_df = (
        pages_df.select(text_or_empty("html").alias("html"))
        .filter(octet_length("html").between(1, max_page_bytes))
        .select(xxhash64("html").alias("draw"), "html")
    )
    # Select the lowest hashes first so that tasks don't each have to send their top N full pages.
    hashes_df = candidates_df.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample_df = candidates_df.join(broadcast(hashes_df), "draw").dropDuplicates(
        ["draw"]
    )
    parsed_pages = [parse_blocks(html) for _, html in sorted(sample_df.collect())]

    texts = [
        block.text
        for block in chain.from_iterable(parsed_pages)
        if len(block.text) > 40
    ]
    generator = LayoutGenerator(texts or [_PLACEHOLDER_TEXT])
    # Oversample a small sample to keep the ratio of real to synthetic pages constant.
    examples = islice(
        cycle(filter(None, map(label_by_landmarks, parsed_pages))), max_pages
    )
    blocks, labels = zip(*examples, *(generator.page() for _ in range(n_layouts)))
    return fit_labeller(
        BlockFeatures.of(blocks), np.fromiter(chain.from_iterable(labels), np.float32)
    )


def extract_main_text(html: Column | str, labeller: BlockLabeller) -> Column:
    """Return the blocks classified as main content, in document order, separated by blank lines."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(extract_articles(pages.to_pylist(), labeller), pa.string())

    return map_texts(html, extract_batch, "string")


def extract_articles(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """Extract the main text of a batch of pages; the executor side of ``extract_main_text``."""
    parsed_pages = [parse_blocks(html) for html in pages]
    if not any(parsed_pages):
        return [""] * len(pages)
    features = BlockFeatures.of(parsed_pages)
    predictions = np.split(
        labeller.probabilities(features) >= 0.5, features.bounds[1:-1]
    )
    return [
        "\n\n".join(block.text for block in compress(blocks, is_main))
        for blocks, is_main in zip(parsed_pages, predictions, strict=True)
    ]
