"""Queries that run each corpus operator on full tables, with the signature (spark, data_dir).

`data_dir` contains `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    katz,
    line_dedup,
    packing,
    quality,
    substring_dedup,
    token_store,
    toxicity,
)
from tallybook.llm.documents import read_corpus_table
from tallybook.sources.scratch import scratch_path

# Hold out one seventh of the documents from language model training, based only on doc_id.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 7 <=> 2"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a hash of the remaining text."""
    return line_dedup.dedup_lines(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long passages each document duplicates from earlier ones, and its remaining text."""
    return substring_dedup.dedup_passages(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_removed > 0 AS has_duplicate",
        "n_words",
        "n_removed",
        "passages",
        "text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster ID."""
    clusters = jaccard_join.cluster_similar_documents(_read_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matched item IDs."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "nvl(array_max(matches.length), 0) AS longest_match",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = _read_documents(spark, data_dir)
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and probabilities, overall and for three abuse types."""
    docs = _read_documents(spark, data_dir)
    chain = toxicity.train_chain_from_flags(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return toxicity.score_toxicity(docs, chain)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz language model trained on all but the holdout set."""
    docs = _read_documents(spark, data_dir)
    model = katz.train_katz(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back a summary of each decoded document."""
    store = token_store.write_tokens(
        _read_documents(spark, data_dir), scratch_path(spark, "tokens")
    )
    return store.read(with_ids=False)


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = html_extraction.train_extractor(html_extraction.label_from_markup(pages))
    return html_extraction.extract_text(pages, model)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return packing.pack(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
