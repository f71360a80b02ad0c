"""Small synthetic text corpora for tests."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.tables import table_path

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row_key",
    "doc",
    "size",
    "n_words",
    "kept",
    "lines",
    "length",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("bedikolusé"[int(digit)] for digit in f"{n * 37}") for n in word_ids
    )


def apply_random_edits(text: str, words_per_edit: int, seed: int) -> str:
    """Randomly replace, delete or insert a word about once every `words_per_edit` words."""
    rng, result = random.Random(seed), []
    for position, word in enumerate(text.split()):
        new_word = f"new{seed}x{position}"
        result += (
            [word]
            if rng.randrange(words_per_edit)
            else rng.choice([[new_word], [], [word, new_word]])
        )
    return " ".join(result)


def edge_case_rows() -> Rows:
    """Return nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    duplicate_row = (9005, prose(9005, 70))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\n\v\f "),
        (None, prose(9003, 60)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (9006, prose(9006, 55)),
        (9006, prose(9007, 65)),
        (-(2**63), "Straße İstanbul ÉTÉ été 漢字 🙂 nul\0byte end <|endoftext|> Å"),
        (2**63 - 1, "x" * 3000 + " one " + "x" * 2999 + "y"),
        (9008, prose(9008, 40_000)),
    ]


def make_documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.selectExpr("*", *(f"'given' AS `{name}`" for name in COLLIDING_COLUMNS))


def row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def run_sql(statement: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()
