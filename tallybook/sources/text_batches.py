"""Text I/O for raw batches: date-partitioned JSON Lines, or one JSON array per file."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions import exprs, json_text
from tallybook.functions.oversized import with_parsed
from tallybook.operators.skew import (
    lookup_join,
    with_running_sums,
    with_global_row_number,
)
from tallybook.session import configure
from tallybook.sources.scratch import checkpoint, stage

# File extensions that Spark recognizes as compressed text.
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"


def write_text_batch(items_df: DataFrame, path: str) -> None:
    """Write (line, landed_on, raw) as text, preserving item order across directories and files.

    Null items become empty lines, and embedded line breaks become spaces. Range partitioning
    splits a high-volume day across multiple files, numbered in range order.
    """
    (
        items_df.orderBy("landed_on", "line")
        .selectExpr(
            "landed_on", r"regexp_replace(nvl(raw, ''), '[\r\n]', ' ') AS value"
        )
        .write.partitionBy("landed_on")
        .options(lineSep="\n", maxRecordsPerFile=0)
        .text(path)
    )


def read_text_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line, landed_on, raw), taking dates from `landed_on=<date>` directories.

    `line` is consecutive from 1, ordered by date, file name (shorter names first, for natural
    numeric order) and position in the file. Only the per-split line counts are sorted, which
    avoids sorting the text itself.
    """
    split_keys = ["file", "split_start"]
    text_df = configure(spark).read.text(path, lineSep="\n", recursiveFileLookup=True)
    # IDs are consecutive within a split. Materialize them so both reads below see the same values.
    lines_df = stage(
        text_df.selectExpr(
            "value AS raw",
            "_metadata.file_path AS file",
            "_metadata.file_size AS file_size",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS id",
        ),
        "text_lines",
    )
    splits_df = lines_df.groupBy(*split_keys, "file_size").agg(
        *exprs(
            "count(*) AS items",
            "max(id) AS last_id",
            "sum(octet_length(raw) + 1) AS bytes",
        )
    )
    # The text reader strips a file's leading byte order mark (BOM). Detect it from the three-byte
    # size difference and restore it so that an item's content does not depend on its position.
    splits_df = splits_df.selectExpr(
        "*",
        "try_cast(regexp_extract(file, 'landed_on=([^/]*)/[^/]*$') AS date) AS landed_on",
        "length(file) AS name_length",
        f"split_start = 0 AND file NOT RLIKE r'{_COMPRESSED}'"
        " AND file_size - sum(bytes) OVER (PARTITION BY file) = 3 AS lost_mark",
    )
    sort_keys = ["landed_on", "name_length", *split_keys]
    offsets_df = with_running_sums(splits_df, [], sort_keys, last_line="items").drop(
        "file_size"
    )
    return lookup_join(lines_df, offsets_df, split_keys, "inner").selectExpr(
        "last_line - (last_id - id) AS line",
        "landed_on",
        r"if(lost_mark AND last_id - id = items - 1, concat('\uFEFF', raw), raw) AS raw",
    )


def read_array_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files as one batch of (line, raw), numbered by file name and position.

    Elements are serialized in parallel, but each file is split by a single task, so use JSON Lines
    or Parquet for large batches. A non-array file fails the read: its item boundaries are unknown.
    """
    files_df = configure(spark).read.text(path, wholetext=True)
    items_df = (
        explode_json_array(
            files_df.selectExpr("_metadata.file_path AS file", "value AS text")
        )
        .filter(
            "if(is_array, index IS NOT NULL, raise_error(concat('not a JSON array: ', file)))"
        )
        .selectExpr("file", "index", f"{json_text.canonical_json('element')} AS raw")
    )
    numbered_df = with_global_row_number(
        stage(items_df, "array_items"), ["file", "index"], "line"
    )
    return numbered_df.select("line", "raw")


def explode_json_array(files_df: DataFrame) -> DataFrame:
    """Explode `text` into rows of `is_array`, `index` and `element` (in `parse_exact` format).

    Text with no elements produces one row with a null index and element. Each array's elements
    are rebalanced across tasks.
    """
    other_cols = [name for name in files_df.columns if name != "text"]
    exploded_df = (
        files_df.selectExpr(
            "*", f"explode(array({json_text.parse_elements('text')})) AS elements"
        )
        .selectExpr(
            "*", "elements IS NOT NULL AS split", "if(split, NULL, text) AS rest"
        )
        .selectExpr(
            *other_cols,
            "split",
            "rest",
            "posexplode_outer(elements) AS (index, element)",
        )
    )
    return (
        with_parsed(
            checkpoint(exploded_df.hint("rebalance", *other_cols, "index")), "rest"
        )
        .selectExpr("*", "try_cast(parsed AS array<variant>) AS rescued")
        .selectExpr("*", "split OR rescued IS NOT NULL AS is_array")
        .selectExpr(
            *other_cols, "is_array", "index", "element", "posexplode_outer(rescued)"
        )
        .selectExpr(
            *other_cols,
            "is_array",
            "nvl(index, pos) AS index",
            "nvl(element, col) AS element",
        )
    )
