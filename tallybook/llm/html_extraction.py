"""Extract the main text of web pages with a graphical model over their DOM trees.

Each block element and text block is classified as content or boilerplate. Node features score the
labels, and parent-child potentials encourage agreement, so a short paragraph is kept with its
article and a long comment is dropped with its section. Text blocks whose marginal probability of
being content exceeds a threshold are kept. Pages are independent, so no shuffle is needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.llm.documents import bounded_sample
from tallybook.llm.page_features import Pages, Zone, prior_model
from tallybook.llm.tasks import Columns, map_chunks
from tallybook.llm.tree_model import TreeModel, fit_tree_model

MAX_TRAINING_PAGES = 400
THRESHOLD = 0.5

_PENALTY = 10.0
_CHUNK_BYTES = 2 << 20


def train_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Train on up to `max_pages` (html, text) rows, where text has one line per content block.

    Each page is also included with its markup names masked, so the model does not depend on them.
    Rows with null text are ignored. Features unseen in training keep their `prior_model` weights.
    """
    valid_pages = labelled.select("html", "text").filter("text IS NOT NULL")
    sample = bounded_sample(valid_pages, max_pages).toArrow()
    pages = Pages(_decode_utf8(sample["html"]))
    targets = [set(text.split("\n")) for text in _decode_utf8(sample["text"])]
    matched = np.array(
        [text in targets[page] for text, page in zip(pages.texts, pages.page)], bool
    )
    labels = pages.forest.below(matched & pages.is_text) > 0
    examples = [(pages.evidence(mask_names), labels) for mask_names in (False, True)]
    return fit_tree_model(examples, prior_model(), _PENALTY)


def label_from_markup(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Derive weak labels from the markup of up to `max_pages` pages, when no better labels exist.

    Returns (html, text) rows. The text is null if the markup does not identify an article.
    """
    sample = bounded_sample(pages.selectExpr("string(html) AS html"), max_pages)
    return map_chunks(
        sample, _label_chunk, "html string, text string", "html", _CHUNK_BYTES
    )


def extract_text(
    pages: DataFrame, model: TreeModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Extract (page_id, url, text, n_chars, confidence) from each (page_id, url, html) row.

    `text` holds the content blocks in page order, one per line, and is empty if there are none or
    the html is null. `confidence` is the mean probability that a block is classified correctly, or
    1 for a page with no blocks. Null IDs and URLs pass through, and duplicate rows are preserved.
    """
    rows = pages.selectExpr("page_id", "string(url) AS url", "string(html) AS html")
    schema = (
        f"page_id {rows.schema['page_id'].dataType.simpleString()},"
        " url string, text string, n_chars bigint, confidence double"
    )
    return map_chunks(
        rows, partial(_extract_chunk, model, threshold), schema, "html", _CHUNK_BYTES
    )


def _extract_chunk(
    model: TreeModel, threshold: float, chunk: pa.RecordBatch
) -> Columns:
    pages = Pages(_decode_utf8(chunk["html"]))
    content_probs = model.marginals(pages.evidence())
    is_content = content_probs > threshold
    texts = _join_text_blocks(pages, is_content)
    expected_errors = np.bincount(
        pages.page, np.abs(is_content - content_probs) * pages.is_text
    )
    return {
        "page_id": chunk["page_id"],
        "url": chunk["url"],
        "text": texts,
        "n_chars": [len(text) for text in texts],
        "confidence": 1
        - expected_errors / np.bincount(pages.page, pages.is_text).clip(1),
    }


def _label_chunk(chunk: pa.RecordBatch) -> Columns:
    pages = Pages(_decode_utf8(chunk["html"]))
    zones, has_article = pages.zones(pages.marks)
    texts = _join_text_blocks(pages, np.isin(zones, [Zone.HEADLINE, Zone.ARTICLE]))
    return {
        "html": chunk["html"],
        "text": pa.array(texts, mask=~has_article[pages.forest.roots]),
    }


def _join_text_blocks(pages: Pages, is_content: np.ndarray) -> list[str]:
    blocks: list[list[str]] = [[] for _ in pages.forest.roots]
    content_nodes = np.flatnonzero(is_content & pages.is_text)
    for node, page in zip(content_nodes.tolist(), pages.page[content_nodes].tolist()):
        blocks[page].append(pages.texts[node])
    return ["\n".join(lines) for lines in blocks]


def _decode_utf8(column: pa.Array) -> list[str]:
    return [
        raw.decode(errors="replace")
        for raw in column.fill_null("").cast("binary").to_pylist()
    ]
