"""Helpers to read corpus tables and to identify, sample and update their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, char_length, col, inline, when, xxhash64

from tallybook.session import configure
from tallybook.sources.tables import table_path

# Identifies rows even when doc_id is null or duplicated. Rows with the same key get the same result.
ROW_KEY = "concat_ws(':', string(doc_id), string(xxhash64(text))) AS row_key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select only doc_id, text and `extra_exprs`, to avoid column name collisions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", *extra_exprs
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return (row_key, doc), nesting all columns in the `doc` struct to avoid name collisions."""
    return docs.selectExpr(ROW_KEY, "struct(*) AS doc")


def unwrap_with_text(wrapped_docs: DataFrame, text_column: str) -> DataFrame:
    """Flatten `doc`, replacing its text with `text_column` and updating n_chars if present.

    Documents whose text was null or is unchanged pass through unmodified.
    """
    updated_doc = col("doc").withField("text", col(text_column))
    doc_schema = wrapped_docs.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", char_length(text_column).cast(doc_schema["n_chars"].dataType)
        )
    is_changed = col("doc.text") != col(text_column)
    return wrapped_docs.select(
        inline(array(when(is_changed, updated_doc).otherwise(col("doc"))))
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash, so the result is independent of partitioning."""
    row_hash: Column = xxhash64(*df.columns)
    # Downsample to about twice the sample size first to keep the shuffle and sort small.
    modulus = max(1, df.count() // (2 * max_rows))
    return (
        df.filter(row_hash % modulus == 0).distinct().orderBy(row_hash).limit(max_rows)
    )
