"""Manual corrections to a raw batch: replacements, additions and withdrawals keyed by line."""

from pyspark.sql import DataFrame

from tallybook.functions import exprs

_IS_VALID_CORRECTION = "(line IS NOT NULL AND operation IN ('put', 'withdraw')) IS TRUE"


def unusable(corrections: DataFrame) -> DataFrame:
    """Return deduplicated corrections with no line or an unknown operation, with a `reason`."""
    return (
        corrections.filter(f"NOT ({_IS_VALID_CORRECTION})")
        .dropDuplicates(["correction_id"])
        .selectExpr("*", "if(line IS NULL, 'no_line', 'unknown_operation') AS reason")
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each line."""
    sort_key = "corrected_at, correction_id"
    latest = f"max_by(struct(operation, raw, {sort_key}), struct({sort_key}))"
    by_line = (
        corrections.filter(_IS_VALID_CORRECTION)
        .groupBy("line")
        .agg(*exprs(f"{latest} AS deciding"))
    )
    return by_line.selectExpr("line", "deciding.*")


def get_superseding_corrections(
    corrections: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return new corrections that are the latest for their line after merging with `existing`."""
    latest = get_latest_corrections(corrections.unionByName(existing))
    return latest.join(existing, ["line", "correction_id"], "left_anti")


def apply_corrections(items: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrected batch: line, raw, origin and the applied correction_id.

    There are usually few corrections. Unlike a full outer join, these two joins let Spark broadcast
    them when they are small enough, which avoids shuffling the batch's raw text.
    """
    latest = get_latest_corrections(corrections)
    unchanged = items.join(latest, "line", "left_anti").selectExpr(
        "line", "raw", "'kept' AS origin", "bigint(NULL) AS correction_id"
    )
    upserts = (
        latest.filter("operation = 'put'")
        .join(items.selectExpr("line", "true AS known"), "line", "left")
        .selectExpr(
            "line", "raw", "if(known, 'replaced', 'added') AS origin", "correction_id"
        )
    )
    return unchanged.unionByName(upserts)
