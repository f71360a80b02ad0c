"""Fallback parser for the rare JSON strings that are too long or too deeply nested for Spark.

Spark's parser fails beyond 1,000 nesting levels and on keys over 50,000 characters, and these
failures are indistinguishable from malformed JSON. Only input that might hit a limit is routed
here, so ordinary rows never go through the Python UDF.
"""

import json
import re
import sys
from collections.abc import Collection
from decimal import Decimal
from functools import partial, update_wrapper

from pyspark import cloudpickle
from pyspark.errors import PySparkValueError
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, udf
from pyspark.sql.types import VariantType, VariantVal
from pyspark.sql.variant_utils import VariantBuilder

from tallybook.functions.json_text import (
    EXPONENT_DIGITS,
    FRACTION_DIGITS,
    HIGH_CHARACTER,
    LONE_SURROGATE,
    MARKER,
    MARKER_PATTERN,
    WHOLE_DIGITS,
)

# Well within the parser's limits, which apply to the slightly longer text with markers added.
MAX_BYTES, MAX_CONTAINERS = 40_000, 900
# Maximum size of a VARIANT value, regardless of how it is built.
MAX_VALUE_BYTES = 128 << 20

_FOLD_DEPTH = 100
_STRING_OR_BRACKET = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[{]|[\]}](?!\s*:)', re.DOTALL
)

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_parsed(
    df: DataFrame, text: str, only: Collection[str] | None = None
) -> DataFrame:
    """Add an `oversized` flag and, for flagged rows, the `parse_exact` value of `text` as `parsed`.

    If `only` is set, other keys are validated and then dropped, so the input can be any size.
    """
    container_count = f"length({text}) - length(replace(replace({text}, '['), '{{'))"
    is_oversized = f"""(octet_length({text}) > {MAX_CONTAINERS}
        AND (octet_length({text}) > {MAX_BYTES} OR {container_count} > {MAX_CONTAINERS})) IS TRUE"""
    oversized_df = df.filter(is_oversized)
    if not df.isStreaming:
        # If this shuffle is empty, Spark does not start any Python workers.
        oversized_df = oversized_df.hint("rebalance")
    parse = update_wrapper(partial(parse_oversized, only=only), parse_oversized)
    parsed = udf(parse, VariantType(), useArrow=True)(make_valid_utf8(text))
    result_df = df.filter(f"NOT ({is_oversized})").selectExpr(
        "*", "false AS oversized", "NULL AS parsed"
    )
    result_df = result_df.union(oversized_df.select("*", lit(True), parsed))
    # A single-row generator stops downstream operators from being pushed into both union branches.
    return result_df.selectExpr(*df.columns, "inline(array(struct(oversized, parsed)))")


def parse_oversized(
    text: str, only: Collection[str] | None = None
) -> VariantVal | None:
    """Parse a single JSON value, returning None if it is invalid or does not fit in a VARIANT."""
    text = re.sub(HIGH_CHARACTER, rf"{MARKER}\g<0>", text.replace("\\\\", r"\u005c"))
    text = re.sub(LONE_SURROGATE, rf"{MARKER}\\u005c\1", text)
    try:
        try:
            normalized = _normalize_json(
                text if only else _stringify_deep_containers(text), only
            )
        except RecursionError:
            normalized = _normalize_json(_stringify_deep_containers(text), only)
        return VariantVal(*VariantBuilder(MAX_VALUE_BYTES).build(normalized))
    except (ValueError, RecursionError, PySparkValueError):
        return None


def _normalize_json(text: str, only: Collection[str] | None = None) -> str:
    """Reserialize with sorted keys, marked numbers and no whitespace. Accepts only strict JSON."""

    def build_object(pairs: list[tuple]) -> dict:
        fields = dict(pairs)
        if len(fields) < len(pairs):
            raise ValueError("a key is repeated")
        return {key: fields[key] for key in sorted(fields) if not only or key in only}

    value = json.loads(
        text,
        object_pairs_hook=build_object,
        parse_int=lambda digits: (
            int(digits) if len(digits.lstrip("-")) < 39 else MARKER + digits
        ),
        parse_float=lambda number: MARKER + _normalize_number(number),
        parse_constant=int,
    )
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _normalize_number(number: str) -> str:
    parts = re.fullmatch(r"(-?)(\d+)\.?(\d*)[eE]?\+?(-?)0*(\d*)", number)
    sign, whole, fraction, exponent_sign, exponent = parts.groups()
    significand = (whole + fraction).rstrip("0")
    if not significand or len(exponent) > EXPONENT_DIGITS:
        return number if significand else "0.0"
    digits = significand.lstrip("0")
    power = int(f"{exponent_sign}0{exponent}") + len(whole) - len(significand)
    scientific = f"{sign}{digits}e{power}"
    if -FRACTION_DIGITS <= power <= WHOLE_DIGITS - len(digits):
        return f"{Decimal(scientific):.{max(1, -power)}f}"
    return scientific


def _stringify_deep_containers(text: str) -> str:
    """Limit nesting by encoding containers as marked strings every `_FOLD_DEPTH` levels.

    Each string produces the same canonical JSON as the container it replaces.
    """
    stack, offset, depth = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth % _FOLD_DEPTH == 0:
                stack[-1].append(text[offset : token.start()])
                stack.append([])
                offset = token.start()
        elif token[0] in ("]", "}") and depth:
            if depth % _FOLD_DEPTH == 0:
                normalized = _normalize_json(
                    "".join(stack.pop()) + text[offset : token.end()]
                )
                serialized = re.sub(MARKER_PATTERN, r"\1\2\3\4", normalized)
                for char in (MARKER, "\\", '"'):
                    serialized = serialized.replace(char, MARKER + char)
                stack[-1].append(
                    json.dumps(MARKER + serialized[:-1] + MARKER + serialized[-1])
                )
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("a container is not closed")
    return "".join(stack[0]) + text[offset:]
