"""Prefilter rows with a Bloom filter to reduce the data shuffled by a join or aggregation.

The filter is stored as a table of 64-bit words with a fixed maximum size. Adding more keys raises
the false positive rate but never changes the final result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallybook.functions import exprs

# Maximum number of rows to broadcast. Three million keys give a false positive rate of about 3%.
SIEVE_WORDS = 1 << 19

_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(sieve_hash, {n}) & 63))" for n in (32, 40)
)


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match a row of `keys` on its columns, plus some false positives."""
    return _split_by_bloom_filter(
        rows, keys.columns, keys.selectExpr(_key_hash_expr(keys.columns))
    )[0]


def split_duplicate_candidates(
    rows: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into possible duplicates and rows known to have a unique key."""
    duplicate_hashes = (
        rows.groupBy(*exprs(_key_hash_expr(key_columns))).count().filter("count > 1")
    )
    return _split_by_bloom_filter(rows, key_columns, duplicate_hashes)


def _key_hash_expr(key_columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key_columns)}) AS sieve_hash"


def _split_by_bloom_filter(
    rows: DataFrame, key_columns: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index_expr = f"pmod(sieve_hash, {SIEVE_WORDS}) AS sieve_word"
    bloom_filter = hashes.groupBy(*exprs(word_index_expr)).agg(
        *exprs(f"bit_or({_BLOOM_MASK_EXPR}) AS sieve_bits")
    )
    hashed = rows.selectExpr("*", _key_hash_expr(key_columns)).selectExpr(
        "*", word_index_expr
    )
    joined = hashed.join(broadcast(bloom_filter), "sieve_word", "left")
    might_contain = expr(f"(({_BLOOM_MASK_EXPR}) & ~nvl(sieve_bits, 0L)) = 0")
    return joined.filter(might_contain).select(*rows.columns), joined.filter(
        ~might_contain
    ).select(*rows.columns)
