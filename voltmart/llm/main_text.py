"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Parsing, feature extraction and classification all run in the task that reads the page, so there is no shuffle.
"""

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.llm.block_features import BlockFeatures, describe_blocks
from voltmart.llm.decision_tree import DecisionTree
from voltmart.llm.html_blocks import Page, read_page
from voltmart.llm.workers import as_strings, with_text_udf

CHUNK_BYTES = 1 << 18


def train_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 2_000,
    max_depth: int = 10,
    min_gain: float = 0.001,
) -> DecisionTree:
    """Train a block classifier on ``html``, labelling a block as content if it appears in ``main_text``.

    Uses at most ``max_pages`` pages, sampled by hash. Rows with a null in either column are ignored.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    sample = (
        valid_pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).toArrow()
    )
    pages = [read_page(markup) for markup in sample["html"].to_pylist()]
    main_texts = (
        f" {' '.join(text.split())} " for text in sample["main_text"].to_pylist()
    )
    labels = [
        f" {block.text} " in text
        for page, text in zip(pages, main_texts)
        for block in page.blocks
    ]
    return DecisionTree.fit(
        _build_feature_matrix(pages), np.array(labels, bool), max_depth, min_gain
    )


def with_main_text(
    pages: DataFrame, tree: DecisionTree, html_col: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with each page's content blocks, in document order and joined by single spaces.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments and hidden
    elements are always excluded. Null pages and pages without content yield an empty string. Truncated
    or badly nested HTML is parsed on a best-effort basis.
    """

    def extract_main_text(html_batch: pa.Array) -> pa.Array:
        parsed_pages = list(map(read_page, as_strings(html_batch)))
        predictions = iter(tree.predict(_build_feature_matrix(parsed_pages)).tolist())
        texts = [
            " ".join(block.text for block in compress(page.blocks, predictions))
            for page in parsed_pages
        ]
        return pa.array(texts, pa.string())

    return with_text_udf(
        pages, "text", html_col, extract_main_text, pa.string(), CHUNK_BYTES
    )


def _build_feature_matrix(pages: list[Page]) -> np.ndarray:
    values = chain.from_iterable(chain.from_iterable(map(describe_blocks, pages)))
    return np.fromiter(values, np.float64).reshape(-1, len(BlockFeatures._fields))
