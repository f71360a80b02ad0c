"""Deduplicate deliveries and detect identity conflicts.

Valid deliveries with the same source and event ID share an identity. If their content matches, the
first to arrive is the accepted event and the rest are replays. Otherwise the identity is a conflict
and all its deliveries are excluded. Using an aggregate instead of a window collapses heavily
replayed events before the shuffle and lets the same code run in batch and streaming jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from tallybook import event_format as fmt
from tallybook.event_format import EVENT_KEY
from tallybook.functions import exprs, is_in
from tallybook.operators.content import (
    TEXT_COLUMNS,
    explode_content_fields,
    filter_valid,
)
from tallybook.operators.sieve import split_duplicate_candidates
from tallybook.operators.skew import lookup_join
from tallybook.operators.unions import union_all
from tallybook.sources.scratch import checkpoint

_CONTENT_COLUMNS = (
    "event_type",
    "entity_id",
    "occurred_at",
    *fmt.PAYLOAD_COLUMNS,
    *TEXT_COLUMNS,
)


def group_by_identity(
    deliveries: DataFrame, group_columns: Sequence[str] = ()
) -> GroupedData:
    """Group by identity. IDs share long prefixes, so their hash goes first to speed up sorting."""
    keys = [*group_columns, *EVENT_KEY]
    return deliveries.groupBy(
        *exprs(f"xxhash64({', '.join(keys)}) AS identity_hash", *keys)
    )


def resolve(deliveries: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate valid `deliveries` to one row per identity within each `group_columns` group.

    Each row has a `deliveries` count, a `conflict` flag, the `line` and `ingested_at` of the first
    arrival, and the content columns, which are only meaningful when there is no conflict.
    """
    return merge(to_identity_records(deliveries), group_columns)


def resolve_stored(
    deliveries: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Like `resolve`, for a table that is cheap to rescan; see `merge_stored`."""
    return merge_stored(to_identity_records(deliveries), group_columns)


def to_identity_records(deliveries: DataFrame) -> DataFrame:
    """Convert each delivery to a single-delivery identity record for `merge`."""
    return deliveries.selectExpr("*", "1L AS deliveries", "false AS conflict")


def merge(identities: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Merge partial `resolve` results into the result for the whole feed."""
    keys = [*group_columns, *EVENT_KEY]
    content_columns = [
        name
        for name in identities.columns
        if name in _CONTENT_COLUMNS and name not in keys
    ]
    return (
        group_by_identity(identities, group_columns)
        .agg(
            *exprs(
                "sum(deliveries) AS deliveries",
                "bool_or(conflict) OR min(business_hash) <> max(business_hash) AS conflict",
                "min(business_hash) AS business_hash",
                "min(struct(ingested_at, line)) AS arrival",
                *(f"any_value({name}) AS {name}" for name in content_columns),
            )
        )
        .selectExpr(
            *keys,
            "arrival.*",
            *content_columns,
            "business_hash",
            "deliveries",
            "conflict",
        )
    )


def merge_stored(identities: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Like `merge`, for a table that is cheap to rescan. Unique identities skip the shuffle."""
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        identities, [*group_columns, *EVENT_KEY]
    )
    merged = merge(duplicate_candidates, group_columns)
    return union_all(merged, unique_rows.select(*merged.columns))


def get_accepted_events(
    deliveries: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the accepted events from valid `deliveries`, the input to all reports and rules."""
    return resolve(deliveries, group_columns).filter("NOT conflict").drop("conflict")


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events of the given types."""
    return events.filter(is_in("event_type", event_types))


def conflicting(deliveries: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Return all valid deliveries of conflicting identities. Pass `conflicts` if precomputed."""
    if conflicts is None:
        conflicts = resolve(deliveries).filter("conflict")
    return lookup_join(
        deliveries, conflicts.selectExpr(*EVENT_KEY), EVENT_KEY, "left_semi"
    )


def get_quarantined_rows(
    decoded: DataFrame, conflicts: DataFrame | None = None
) -> DataFrame:
    """Return the invalid and conflicting rows from `decode`, each with its exception `code`.

    Conflicting deliveries include only their line and identity, to avoid shuffling all payloads a
    second time. Use `conflicting` and `explain_conflicts` for the full variants.
    """
    conflicting_rows = conflicting(filter_valid(decoded), conflicts)
    return union_all(
        get_rejected_rows(decoded),
        conflicting_rows.selectExpr("line", *EVENT_KEY, "'identity_conflict' AS code"),
    )


def get_rejected_rows(decoded: DataFrame) -> DataFrame:
    """Return the invalid rows from `decode`, with their raw text and validation error."""
    return decoded.filter("NOT valid").selectExpr(
        "line", "source", "event_id", "'invalid_schema' AS code", "message", "raw"
    )


def explain_conflicts(conflicts: DataFrame) -> DataFrame:
    """For each row from `conflicting`, report its identity's variant count and differing fields."""
    variant_keys = [*EVENT_KEY, "business_hash"]
    compared_columns = (
        "entity_id",
        "event_type",
        "occurred_at",
        "payload",
        "envelope_extra",
    )
    variants = conflicts.groupBy(*variant_keys).agg(
        *exprs(
            "count(*) AS copies",
            "min(line) AS variant_line",
            *(f"any_value({name}) AS {name}" for name in compared_columns),
        )
    )
    variants = checkpoint(variants)
    identity_counts = variants.groupBy(*EVENT_KEY).agg(
        *exprs("sum(copies) AS deliveries", "count(*) AS variants")
    )
    field_stats = (
        explode_content_fields(variants, list(EVENT_KEY))
        .groupBy(*EVENT_KEY, "in_payload", "field")
        .agg(*exprs("count(*) AS holders", "min(value) <> max(value) AS values_differ"))
    )
    differences = (
        lookup_join(field_stats, identity_counts, EVENT_KEY, "inner")
        .groupBy(*EVENT_KEY, "deliveries", "variants")
        .agg(
            *exprs(
                "array_join(sort_array(collect_set(field)"
                " FILTER (WHERE values_differ OR holders < variants)), ',') AS differing_fields"
            )
        )
    )
    lines = lookup_join(
        conflicts.selectExpr("line", *variant_keys),
        variants.selectExpr(*variant_keys, "variant_line"),
        variant_keys,
        "inner",
    )
    return lookup_join(lines, differences, EVENT_KEY, "inner").selectExpr(
        "line", *EVENT_KEY, "deliveries", "variants", "variant_line", "differing_fields"
    )


def with_first_line(deliveries: DataFrame) -> DataFrame:
    """Add `first_line`, the minimum line number among deliveries with the same content."""
    first_lines = deliveries.groupBy("business_hash").agg(
        *exprs("min(line) AS first_line")
    )
    joined = lookup_join(deliveries, first_lines, ["business_hash"], "inner")
    return joined.selectExpr(*deliveries.columns, "first_line")


def summarize_delivery_quality(decoded: DataFrame) -> DataFrame:
    """Count every row from `decode` as invalid, conflicting, accepted or replayed, per source."""
    identities = decoded.groupBy(
        *exprs("source", "if(valid, event_id, NULL) AS event_id")
    ).agg(
        *exprs(
            "count_if(NOT valid) AS invalid",
            "count_if(valid) AS copies",
            "min(business_hash) <> max(business_hash) AS conflict",
        )
    )
    return identities.groupBy(*exprs("nvl(source, '(unknown)') AS source")).agg(
        *exprs(
            "sum(invalid + copies) AS deliveries",
            "sum(invalid) AS invalid",
            "sum(if(conflict, copies, 0)) AS conflicting",
            "count_if(NOT conflict) AS accepted",
            "sum(if(NOT conflict, copies - 1, 0)) AS replays",
            "max(copies) AS max_deliveries",
        )
    )
