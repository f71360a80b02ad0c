"""Extract and hash the business content that determines whether a resent item is a replay.

Content is every field except `ingested_at`, including extra fields, regardless of JSON formatting.
"""

from pyspark.sql import DataFrame

from tallybook import event_format as fmt
from tallybook.functions import case, exprs, json_text
from tallybook.functions.json_text import (
    canonical_json,
    member,
    members,
    parse_exact,
    strip_markers,
)
from tallybook.functions.oversized import with_parsed
from tallybook.functions.times import format_timestamp
from tallybook.operators.validation import describe_rejects, validate

# The content as JSON text, and any order ID referenced by an extra field. These columns make up
# most of a delivery's size and are only needed for audits and lookups.
TEXT_COLUMNS = ("payload", "envelope_extra", "further_order_id")


def decode(items: DataFrame) -> DataFrame:
    """Decode each raw item into one delivery row, in a single pass without a shuffle.

    A `valid` row has typed fields, the `TEXT_COLUMNS` and a `business_hash`.
    An invalid row has its `raw` text and a validation error `message`.
    """
    deliveries = describe_rejects(with_business_hash(validate(items)))
    payload_order_id = json_text.strict_cast(
        member("item", "payload.order_id"), "STRING"
    )
    return deliveries.selectExpr(
        *items.columns,
        *(name for name in fmt.ENVELOPE if name != "schema_version"),
        *fmt.PAYLOAD_COLUMNS,
        "payload",
        "envelope_extra",
        f"if(valid AND order_id IS NULL, {payload_order_id}, NULL) AS further_order_id",
        "business_hash",
        "valid",
        "message",
    )


def filter_valid(deliveries: DataFrame) -> DataFrame:
    """Return the valid rows from `decode`, dropping the columns that describe rejected rows."""
    return deliveries.filter("valid").drop("valid", "raw", "message")


def with_business_hash(validated: DataFrame) -> DataFrame:
    """Add the SHA-256 of each valid item's content, serialised as canonical JSON.

    Also adds `payload`, the full payload with the default currency filled in, and
    `envelope_extra`, the extra top-level fields or null. Rows with a parsed `item` are serialised
    from it; the rest are serialised from their typed columns.
    """
    occurred_at = format_timestamp("occurred_at")
    field_exprs = {
        name: _json_value_expr(name, rule) for name, rule in fmt.ENVELOPE.items()
    }
    field_exprs |= {
        "occurred_at": _json_value_expr(occurred_at, fmt.TIMESTAMP),
        "payload": "payload",
    }
    del field_exprs["ingested_at"]
    normalised = {
        "occurred_at": f"cast({occurred_at} AS variant)",
        "payload": "full_payload",
    }
    json_with_extras = canonical_json(
        f"transform_values({_extra_fields_expr('item', _string_array_expr(['ingested_at']))},"
        f" (key, held) -> {case('key', normalised, 'held')})"
    )
    payload = f"if(valid AND item IS NULL, {_typed_payload_expr()}, {canonical_json('full_payload')})"
    content = f"if(envelope_extra IS NULL, {_json_object_expr(field_exprs)}, {json_with_extras})"
    return (
        validated.selectExpr(
            "*",
            f"if(valid, {_full_payload_expr()}, NULL) AS full_payload",
            f"if(valid, {_extra_fields_expr('item', _string_array_expr(fmt.ENVELOPE_KEYS))}, NULL) AS further",
        )
        .selectExpr(
            "* EXCEPT (further)",
            f"{payload} AS payload",
            f"if(size(further) > 0, {canonical_json('further')}, NULL) AS envelope_extra",
        )
        .selectExpr(
            "* EXCEPT (full_payload)",
            f"if(valid, sha2({content}, 256), NULL) AS business_hash",
        )
    )


def explode_content_fields(deliveries: DataFrame, id_columns: list[str]) -> DataFrame:
    """Return a row per top-level or direct payload field: `id_columns`, in_payload, field, value."""

    def field_entries_expr(section: str, prefix: str) -> str:
        return f"""transform(map_entries({members(member("parts", section))}), entry -> struct(
            {bool(prefix)} AS in_payload,
            concat('{prefix}', {strip_markers("entry.key")}) AS field,
            {canonical_json("entry.value")} AS value))"""

    envelope_fields = ", ".join(
        f"struct(false AS in_payload, '{name}' AS field, cast({name} AS string) AS value)"
        for name in ("entity_id", "event_type", "occurred_at")
    )
    json_expr = """concat('{"further":', nvl(envelope_extra, '{}'), ',"payload":', payload, '}')"""
    fields = f"array({envelope_fields}), {field_entries_expr('further', '')}, {field_entries_expr('payload', 'payload.')}"
    return (
        with_parsed(deliveries.selectExpr("*", f"{json_expr} AS text"), "text")
        .selectExpr("*", f"if(oversized, parsed, {parse_exact('text')}) AS parts")
        .selectExpr(*id_columns, f"inline(concat({fields}))")
    )


def profile_extra_fields(validated: DataFrame) -> DataFrame:
    """Profile fields outside the schema: location, JSON type, frequency, and first and last seen.

    These fields are retained and hashed, so a new one can turn replays into conflicts.
    """

    def extra_entries_expr(location: str, object_expr: str, known_keys: str) -> str:
        return f"""transform(map_entries({_extra_fields_expr(object_expr, known_keys)}), entry -> struct(
            '{location}' AS place,
            {strip_markers("entry.key")} AS field,
            {json_text.json_type("entry.value")} AS json_type))"""

    payload_keys = _keys_by_type_expr(
        {event_type: fmt.payload_keys(event_type) for event_type in fmt.EVENT_TYPES}
    )
    lines = member("item", "payload.lines", "array<variant>")
    line_extras = extra_entries_expr("line", "element", _keys_by_type_expr(fmt.LINE))
    all_extras = (
        extra_entries_expr("envelope", "item", _string_array_expr(fmt.ENVELOPE_KEYS)),
        extra_entries_expr("payload", member("item", "payload"), payload_keys),
        f"if(lines IS NULL, array(), flatten(transform({lines}, element -> {line_extras})))",
    )
    return (
        validated.filter("valid AND item IS NOT NULL")
        .selectExpr(
            "event_type",
            "ingested_at",
            f"inline(array_distinct(concat({', '.join(all_extras)})))",
        )
        .groupBy("event_type", "place", "field", "json_type")
        .agg(
            *exprs(
                "count(*) AS deliveries",
                "min(ingested_at) AS first_seen",
                "max(ingested_at) AS last_seen",
            )
        )
    )


def _json_value_expr(value: str, rule: fmt.FieldRule) -> str:
    """Build SQL that serialises a typed value as JSON. The value must not need escaping."""
    return (
        f"""concat('"', {value}, '"')"""
        if rule.sql_type == "STRING"
        else f"string({value})"
    )


def _json_object_expr(field_exprs: dict[str, str]) -> str:
    """Build SQL for a canonical JSON object from serialised field values, omitting nulls."""
    pairs = ", ".join(
        f"""concat('"{key}":', {field_exprs[key]})""" for key in sorted(field_exprs)
    )
    return f"concat('{{', concat_ws(',', {pairs}), '}}')"


def _typed_payload_expr() -> str:
    """Build SQL that serialises the payload from typed columns, for rows with no parsed `item`."""
    line_rules = fmt.all_fields(fmt.LINE)
    line = _json_object_expr(
        {
            key: _json_value_expr(f"element.{key}", rule)
            for key, rule in line_rules.items()
        }
    )
    lines = f"concat('[', array_join(transform(lines, element -> {line}), ','), ']')"
    scalars = {
        name: _json_value_expr(name, rule)
        for name, rule in fmt.all_fields(fmt.PAYLOAD).items()
    }
    return _json_object_expr(scalars | {"lines": lines})


def _full_payload_expr() -> str:
    """Build SQL for the `item` payload as a variant, with the currency if its event type has one."""
    lacks_currency = (
        f"currency IS NOT NULL AND {member('item', 'payload.currency')} IS NULL"
    )
    payload_map = member("item", "payload", "map<string,variant>")
    with_currency = f"to_variant_object(map_concat({payload_map}, map('currency', cast(currency AS variant))))"
    return f"""CASE WHEN item IS NULL THEN NULL WHEN {lacks_currency} THEN {with_currency}
        ELSE {member("item", "payload")} END"""


def _keys_by_type_expr(keys_by_type: dict) -> str:
    return case(
        "event_type",
        {
            event_type: _string_array_expr(names)
            for event_type, names in keys_by_type.items()
        },
    )


def _string_array_expr(names) -> str:
    return "array({})".format(", ".join(f"'{name}'" for name in names))


def _extra_fields_expr(object_expr: str, known_keys: str) -> str:
    """Build SQL for the fields of a variant object whose keys are not in the `known_keys` array."""
    return f"map_filter({members(object_expr)}, (key, held) -> NOT array_contains({known_keys}, key))"
