"""Validate raw JSON items against the event format and decode them into typed columns.

Validation runs row by row, needs no shuffle, and supports both batch and streaming input.
Malformed items never fail the job.

Most items pass the fast-path check in `plain_items`. The rest are parsed as VARIANT and rechecked
with extra fields ignored. Only items that fail both checks go through `item_faults`, which is ten
times as expensive. All three stages use the same patterns from `event_format`.
"""

from pyspark.sql import DataFrame

from tallybook import event_format as fmt
from tallybook.functions import (
    case,
    exprs,
    item_faults,
    json_text,
    let,
    is_in,
    plain_items,
)
from tallybook.functions.json_text import member, strip_markers
from tallybook.functions.oversized import with_parsed
from tallybook.functions.times import parse_timestamp

MAX_MESSAGE_LENGTH = 1200


def validate(items: DataFrame) -> DataFrame:
    """Validate the `raw` column of `items`, adding the decoded fields and the validation result.

    `violations` lists every error as (part, path, problem, rule); `valid` is true if it is empty.
    Each envelope and payload field of a valid item becomes a column, null if the event type does
    not define it. `item` holds the `parse_exact` value of any JSON text that misses the fast path.
    Only invalid items keep their `raw` text.
    """
    fast_path = "struct(candidate AS fields, cast(NULL AS variant) AS item, array() AS violations)"
    result_expr = f"if({plain_items.is_plain('candidate')}, {fast_path}, {_validation_expr('raw')})"
    return (
        with_parsed(items, "raw")
        .selectExpr("*", f"{plain_items.guess_event_type('raw')} AS named_type")
        .selectExpr(
            "*", f"{plain_items.parse_candidate('raw', 'named_type')} AS candidate"
        )
        .selectExpr("*", f"{result_expr} AS verdict")
        # A single-row generator blocks predicate pushdown through the projections, which would
        # re-parse the item for every field that a downstream filter references.
        .selectExpr(*items.columns, "inline(array(verdict))")
        .selectExpr(
            *(name for name in items.columns if name != "raw"),
            "if(fields IS NULL, raw, NULL) AS raw",
            *_typed_column_exprs(),
            "item",
            "violations",
            "fields IS NOT NULL AS valid",
        )
    )


def describe_rejects(validated: DataFrame) -> DataFrame:
    """Prepare the invalid items returned by `validate` for quarantine.

    Each rejected row gets an error `message`. Its `source` is kept only if it is a valid ID. Its
    `event_id` is kept if a string, formatted in decimal if an integer, and 'unknown' otherwise.
    """
    id_type = json_text.json_type(member("item", "event_id"))
    messages = "transform(violations, v -> concat(v.path, ' is ', v.problem, ' (', v.rule, ')'))"
    return validated.selectExpr(
        "* EXCEPT (source, event_id)",
        f"""CASE WHEN valid THEN source WHEN NOT array_contains(violations.path, 'source')
            THEN {member("item", "source", "string")} END AS source""",
        f"""CASE WHEN valid THEN event_id WHEN {id_type} IN ('string', 'integer')
            THEN {strip_markers(member("item", "event_id", "string"))} ELSE 'unknown' END AS event_id""",
        f"if(valid, NULL, left(array_join({messages}, '; '), {MAX_MESSAGE_LENGTH})) AS message",
    )


def violations(validated: DataFrame) -> DataFrame:
    """Return one row per violation: line, part ('envelope' or 'payload'), path, problem, rule."""
    return validated.selectExpr("line", "inline(violations)")


def count_violations_by_rule(validated: DataFrame) -> DataFrame:
    """Count violations by rule and field, ignoring line item indexes, to show what to fix."""
    return (
        violations(validated)
        .selectExpr("*", r"regexp_replace(path, r'\[\d+\]', '[]') AS field")
        .groupBy("rule", "part", "field", "problem")
        .agg(*exprs("count(*) AS violations", "min(line) AS first_line"))
    )


def _validation_expr(text: str) -> str:
    """Build SQL that parses any text into `fields` (null if invalid), `item` and `violations`."""
    fields = (
        f"if(size(violations) = 0, try_cast(item AS {plain_items.ITEM_TYPE}), NULL)"
    )
    result = f"struct({fields} AS fields, item AS item, violations AS violations)"
    is_valid = plain_items.is_valid_ignoring_extra_fields("item")
    validated = let(
        "violations",
        f"if({is_valid}, array(), {item_faults.validation_errors('item')})",
        result,
    )
    return let(
        "item", f"if(oversized, parsed, {json_text.parse_exact(text)})", validated
    )


def _typed_column_exprs() -> list[str]:
    """Build one typed column expression per field, null for event types that do not define it."""
    columns = [
        f"{_typed_value_expr(f'fields.{name}', rule)} AS {name}"
        for name, rule in fmt.ENVELOPE.items()
    ]
    for name, rule in fmt.all_fields(fmt.PAYLOAD).items():
        event_types = [kind for kind, rules in fmt.PAYLOAD.items() if name in rules]
        value = _typed_value_expr(f"fields.payload.{name}", rule)
        columns.append(
            f"if({is_in('fields.event_type', event_types)}, {value}, NULL) AS {name}"
        )
    lines_by_type = {
        kind: _typed_lines_expr("fields.payload.lines", rules)
        for kind, rules in fmt.LINE.items()
    }
    return [*columns, f"{case('fields.event_type', lines_by_type)} AS lines"]


def _typed_value_expr(value: str, rule: fmt.FieldRule) -> str:
    if rule == fmt.TIMESTAMP:
        return parse_timestamp(value)
    if rule.is_free_text:
        return f"if(item IS NULL, {value}, {strip_markers(value)})"
    return f"coalesce({value}, '{rule.default}')" if rule.default else value


def _typed_lines_expr(lines: str, rules: dict[str, fmt.FieldRule]) -> str:
    """Build SQL that nulls out the fields of `lines` that only other event types define."""
    all_fields = fmt.all_fields(fmt.LINE)
    if rules.keys() == all_fields.keys():
        return lines
    columns = ", ".join(
        f"{lines}.{name}" if name in rules else "array()" for name in all_fields
    )
    return f"cast(arrays_zip({columns}) AS {fmt.PAYLOAD_COLUMNS['lines']})"
