"""Remove lines that many documents share, such as licences, menus and signatures.

Built-in functions do all the work. Lines cross the network as hashes, and each text only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    char_length,
    col,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

from tallybook.functions import exprs
from tallybook.llm.documents import ROW_KEY, texts, unwrap_with_text, wrap_documents
from tallybook.llm.words import WHITE_SPACE
from tallybook.llm.workspace import save
from tallybook.operators.skew import lookup_join
from tallybook.sources.scratch import scratch_folder

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """For each row: doc_id, n_lines, n_dropped and the `text` that is left.

    Texts are split at line feeds; a null or empty text is one empty line. A line's key is the line
    without white space at its ends and with A-Z in lower case. A key of at least `min_chars` code
    points that at least `min_documents` documents hold is dropped wherever it stands, except in
    the document with the largest doc_id.

    Rows with one doc_id count as one document. A row without a doc_id counts as none, and is never
    the one that keeps a line.
    """
    return _remove_duplicate_lines(docs, min_chars, min_documents).selectExpr(
        "doc.doc_id", "n_lines", "n_dropped", "kept AS text"
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """All rows and columns of `docs`, with the texts that `dedup_lines` leaves, even if empty."""
    return unwrap_with_text(
        _remove_duplicate_lines(docs, min_chars, min_documents), "kept"
    )


def _remove_duplicate_lines(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    # Between two dropped positions lies a slice of kept lines, so long texts take linear time.
    kept_slices = """zip_with(
        array_prepend(dropped, -1), array_append(dropped, size(lines)),
        (after, before) -> slice(lines, after + 2, before - after - 1))"""
    return (
        lookup_join(
            wrap_documents(docs),
            _find_dropped_positions(docs, min_chars, min_documents),
            ["row_key"],
            "left",
        )
        .selectExpr(
            "doc",
            r"split(nvl(doc.text, ''), '\n') AS lines",
            "nvl(dropped, array()) AS dropped",
        )
        .selectExpr(
            "doc",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
            rf"array_join(flatten({kept_slices}), '\n') AS kept",
        )
    )


def _find_dropped_positions(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """For each row_key that loses lines: their positions, ascending."""
    line_hash = ["high", "low"]
    with scratch_folder(docs.sparkSession) as folder:
        lines = save(_hash_lines(docs, min_chars), "lines", folder)
        common = (
            lines.groupBy(*line_hash)
            .agg(*exprs("count(DISTINCT doc_id) AS documents", "max(doc_id) AS keeper"))
            .filter(col("documents") >= min_documents)
        )
        dropped = (
            lookup_join(lines, common, line_hash, "inner")
            .filter("NOT doc_id <=> keeper")
            .groupBy("row_key")
            .agg(*exprs("sort_array(collect_set(position)) AS dropped"))
        )
        return save(dropped, "dropped_lines")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each long enough line's place, and 128 bits of hash of its key."""
    place = ["doc_id", "row_key", "position"]
    return (
        texts(docs, ROW_KEY)
        .selectExpr(
            "doc_id", "row_key", r"posexplode(split(text, '\n')) AS (position, line)"
        )
        .select(*place, btrim("line", lit(WHITE_SPACE)).alias("line"))
        .filter(char_length("line") >= min_chars)
        .select(*place, _lower_ascii(col("line")).alias("key"))
        .selectExpr(*place, "xxhash64(key) AS high", "xxhash64(1, key) AS low")
    )


def _lower_ascii(line: Column) -> Column:
    """`lower` is much the faster, but would also change letters beyond ASCII."""
    plain = octet_length(line) == char_length(line)
    return when(plain, lower(line)).otherwise(
        translate(line, _CAPITALS, _CAPITALS.lower())
    )
