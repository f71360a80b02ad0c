"""Fast-path validation, which handles nearly all items.

An item is *plain* if it is valid and has no extra fields or escape sequences. A single regex match
and one typed parse are enough to verify this and extract its values.
"""

from tallybook import event_format as fmt
from tallybook.functions import case, json_patterns, let, matches
from tallybook.functions.json_text import MARKER, member

# Superset schema of all event types, plus a corrupt-record column for malformed JSON.
ITEM_TYPE = fmt.struct_type(
    fmt.sql_types(fmt.ENVELOPE)
    | {"payload": fmt.struct_type(fmt.PAYLOAD_COLUMNS), "malformed": "STRING"}
)


def guess_event_type(text: str) -> str:
    """Extract the likely event type with a regex, without parsing the JSON."""
    return rf"""regexp_extract({text}, r'"event_type"\s*+:\s*+"([^"]*+)')"""


def parse_candidate(text: str, event_type: str) -> str:
    """Parse `text` as `ITEM_TYPE` if it matches its event type's pattern with no escapes; else null."""
    parsed = f"from_json({text}, '{ITEM_TYPE}', map('columnNameOfCorruptRecord', 'malformed'))"
    return f"if(NOT contains({text}, chr(92)) AND {_matches_item_pattern(text, event_type)}, {parsed}, NULL)"


def is_plain(candidate: str) -> str:
    """Check that a `parse_candidate` result is well-formed, with no duplicate keys or order SKUs.

    The pattern already checked the field count, so a duplicate key implies a missing required field.
    """
    payload = f"{candidate}.payload"
    lines = f"{candidate}.payload.lines"
    checks = {
        event_type: _has_required_fields(rules, payload)
        for event_type, rules in fmt.PAYLOAD.items()
    }
    for event_type, rules in fmt.LINE.items():
        checks[
            event_type
        ] += (
            f" AND forall({lines}, element -> {_has_required_fields(rules, 'element')})"
        )
    checks[fmt.ORDER] += f" AND size(array_distinct({lines}.sku)) = size({lines})"
    return (
        f"{candidate}.malformed IS NULL AND {_has_required_fields(fmt.ENVELOPE, candidate)}"
        f" AND {case(f'{candidate}.event_type', checks)}"
    )


def is_valid_ignoring_extra_fields(item: str) -> str:
    """Check whether a `parse_exact` result is plain after dropping fields no event type defines.

    This avoids running detailed error reporting on valid data when a producer adds a field to every item.
    """

    def as_variant_fields(names) -> dict[str, str]:
        return dict.fromkeys(names, "variant")

    lines_schema = (
        f"array<{fmt.struct_type(as_variant_fields(fmt.all_fields(fmt.LINE)))}>"
    )
    payload_schema = fmt.struct_type(
        as_variant_fields(fmt.PAYLOAD_COLUMNS) | {"lines": lines_schema}
    )
    item_schema = fmt.struct_type(
        as_variant_fields(fmt.ENVELOPE) | {"payload": payload_schema}
    )
    event_type = member(item, "event_type", "string")
    serialized = "to_json(listed, map('ignoreNullFields', 'true'))"
    skus = "try_cast(listed.payload.lines.sku AS array<string>)"
    matches_pattern = let(
        "text",
        serialized,
        f"NOT contains(text, '{MARKER}') AND {_matches_item_pattern('text', event_type)}",
    )
    has_unique_skus = (
        f"{event_type} <> '{fmt.ORDER}' OR size(array_distinct({skus})) = size({skus})"
    )
    return let(
        "listed",
        f"try_cast({item} AS {item_schema})",
        f"{matches_pattern} AND ({has_unique_skus})",
    )


def _matches_item_pattern(text: str, event_type: str) -> str:
    return case(
        event_type,
        {name: matches(text, _item_pattern(name)) for name in fmt.EVENT_TYPES},
    )


def _item_pattern(event_type: str) -> str:
    nested = {}
    if event_type in fmt.LINE:
        nested["lines"] = json_patterns.array(
            _object_pattern(fmt.LINE[event_type]), fmt.MAX_LINES
        )
    payload = _object_pattern(fmt.PAYLOAD[event_type], **nested)
    return json_patterns.document(_object_pattern(fmt.ENVELOPE, payload=payload))


def _object_pattern(rules: dict[str, fmt.FieldRule], **nested: str) -> str:
    patterns = {name: rule.pattern for name, rule in rules.items()}
    optional = [name for name, rule in rules.items() if rule.default]
    return json_patterns.closed_object(patterns | nested, optional)


def _has_required_fields(rules: dict[str, fmt.FieldRule], struct_expr: str) -> str:
    required = (name for name, rule in rules.items() if not rule.default)
    return " AND ".join(f"{struct_expr}.{name} IS NOT NULL" for name in required)
