"""Slow-path validation: check an item field by field and collect all errors."""

from tallybook import event_format as fmt
from tallybook.functions import case, typed_literal, let, matches, is_in
from tallybook.functions.json_text import member, members, scalar_text

_CHECKS_TYPE = (
    "array<struct<field: string, rule: string, pattern_no: string, optional: boolean>>"
)


def validation_errors(item: str) -> str:
    """Return an array of (part, path, problem, rule) for a `parse_exact` value, empty if valid.

    The payload is validated whenever it is an object and the event type is known, regardless of
    other errors.
    """
    fields = f"""struct(
        {members(item)} AS envelope,
        {member(item, "event_type", "string")} AS kind,
        {member(item, "payload", "map<string,variant>")} AS payload,
        {member(item, "payload.lines", "array<map<string,variant>>")} AS lines)"""
    item_type_error = _error_struct("envelope", "'$'", "'object'")
    payload_type_error = _error_struct(
        "envelope", "'payload'", "'object'", _error_type("given.envelope.payload")
    )
    envelope_errors = _field_errors(
        "envelope", "given.envelope", {"any": fmt.ENVELOPE}, "'any'"
    )
    payload_errors = _field_errors(
        "payload", "given.payload", fmt.PAYLOAD, "given.kind"
    )
    errors = f"""if(given.envelope IS NULL, array({item_type_error}), concat(
        {envelope_errors},
        CASE WHEN given.payload IS NULL THEN array({payload_type_error})
            WHEN {is_in("given.kind", fmt.EVENT_TYPES)} THEN concat({payload_errors}, {_line_errors()})
            ELSE array() END))"""
    return let("given", fields, errors)


def _line_errors() -> str:
    """Return validation errors for `lines`. Elements are skipped if the array size is invalid."""
    path_parts = "'lines[', string(i + 1), ']'"
    line_type_error = _error_struct("payload", f"concat({path_parts})", "'object'")
    field_errors = _field_errors(
        "payload", "element", fmt.LINE, "given.kind", f"concat({path_parts}, '.')"
    )
    line_count_error = _error_struct(
        "payload", "'lines'", "'line_count'", _error_type("given.payload.lines")
    )
    duplicate_sku_error = _error_struct(
        "payload", "'lines'", "'unique_skus'", "'repeated_sku'"
    )
    skus = f"transform(given.lines, element -> {scalar_text('element.sku')})"
    has_duplicate_skus = let(
        "ids",
        f"filter({skus}, text -> {matches('text', fmt.ID.pattern)})",
        "size(array_distinct(ids)) < size(ids)",
    )
    return f"""CASE WHEN NOT {is_in("given.kind", fmt.LINE)} THEN array()
        WHEN size(given.lines) BETWEEN 1 AND {fmt.MAX_LINES} THEN concat(
            if(given.kind = '{fmt.ORDER}' AND {has_duplicate_skus}, array({duplicate_sku_error}), array()),
            flatten(transform(given.lines, (element, i) ->
                if(element IS NULL, array({line_type_error}), {field_errors}))))
        ELSE array({line_count_error}) END"""


def _field_errors(
    part: str, fields: str, rules_by_type: dict, event_type: str, prefix: str = "''"
) -> str:
    """Return validation errors for the `fields` map, using the rules for `event_type`.

    A single check iterates over a lookup table of field rules, which keeps the expression small.
    """
    patterns = sorted(
        {rule.pattern for rules in rules_by_type.values() for rule in rules.values()}
    )
    pattern_ids = {pattern: str(index) for index, pattern in enumerate(patterns)}
    checks_by_type = {
        key: [
            {
                "field": field,
                "rule": rule.name,
                "pattern_no": pattern_ids[rule.pattern],
                "optional": rule.default is not None,
            }
            for field, rule in rules.items()
        ]
        for key, rules in rules_by_type.items()
    }
    checks = (
        f"{typed_literal(checks_by_type, f'map<string,{_CHECKS_TYPE}>')}[{event_type}]"
    )
    value = f"{fields}[check.field]"
    # Use literal patterns: a regex read from the data would be recompiled for every value.
    predicates = {
        pattern_id: matches("text", pattern)
        for pattern, pattern_id in pattern_ids.items()
    }
    is_valid = let("text", scalar_text(value), case("check.pattern_no", predicates))
    error = _error_struct(
        part, f"concat({prefix}, check.field)", "check.rule", _error_type(value)
    )
    failed_checks = (
        f"filter({checks}, check -> NOT coalesce({is_valid}, check.optional))"
    )
    return f"transform({failed_checks}, check -> {error})"


def _error_struct(part: str, path: str, rule: str, problem: str = "'invalid'") -> str:
    return f"struct('{part}' AS part, {path} AS path, {problem} AS problem, {rule} AS rule)"


def _error_type(value: str) -> str:
    return f"if({value} IS NULL, 'missing', 'invalid')"
