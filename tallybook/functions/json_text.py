"""Strict JSON parsing and canonical serialization, built on Spark's VARIANT type.

Canonical JSON has keys sorted by code point at every depth, no whitespace between tokens and only
the escapes that JSON requires. Numbers keep full precision at any length or magnitude. Those with
a fraction or exponent are normalized and remain distinct from integers: 2 is not 2.0.
"""

from tallybook.functions import let, matches
from tallybook.functions.times import MICROSECOND_FORMAT

# U+D7FF, the last character before the surrogate range, marks tokens rewritten by `parse_exact`.
MARKER = "\ud7ff"
# Matches a marked number, either delimiter of a stringified container, or any marked character.
MARKER_PATTERN = (
    rf'"{MARKER}(-?\d[\d.eE+-]*)"|"{MARKER}([\[{{])|{MARKER}([\]}}])"|{MARKER}\\?(.)'
)
HIGH_CHARACTER = r"[\uD7FF\uE000-\uFFFF]|\\u(?i:d7ff|[ef]...)"
LONE_SURROGATE = (
    r"\\(u(?i:d[89ab][0-9a-f]{2}(?!\\ud[c-f])|(?<!\\ud[89ab]..\\u)d[c-f][0-9a-f]{2}))"
)

_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"?'
# A number ending at a value boundary, and a number that VARIANT cannot store losslessly.
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}]|\s*+\z)"
_INEXACT_NUMBER = rf"(?=-?\d++[.eE]|-?\d{{39}}){_NUMBER}"
_OTHER_TOKENS = rf'(?:[^"\d-]++|{_STRING_TOKEN}|(?!{_INEXACT_NUMBER})[\d.eE+-]++)++'

# Maximum digits before and after the decimal point for a non-integer to use fixed-point notation.
WHOLE_DIGITS, FRACTION_DIGITS = 20, 18
# Numbers with longer exponents are not normalized, so reformatting one counts as a change.
EXPONENT_DIGITS = 36


def to_lossless_json(value: str = "struct(*)") -> str:
    """Serialize a struct (default: the whole row) to JSON, keeping nulls and exact timestamps."""
    options = (
        f"map('ignoreNullFields', 'false', 'timestampFormat', '{MICROSECOND_FORMAT}')"
    )
    return f"to_json({value}, {options})"


def utf8_text(content: str) -> str:
    """Decode bytes as UTF-8, returning null if they are malformed."""
    return f"try_validate_utf8(cast({content} AS string))"


def member(value: str, path: str, sql_type: str = "variant") -> str:
    """Extract a dotted `path` from a variant. A variant result is null only if it is missing."""
    return f"try_variant_get({value}, '$.{path}', '{sql_type}')"


def members(value: str) -> str:
    """Cast a variant object to a map of variants, returning null for non-objects."""
    return f"try_cast({value} AS map<string,variant>)"


def is_object(value: str) -> str:
    """Check whether a variant is a JSON object."""
    return f"try_cast({value} AS struct<>) IS NOT NULL"


def strict_cast(value: str, sql_type: str) -> str:
    """Cast a `parse_exact` value to STRING, BIGINT or BOOLEAN without type coercion.

    A type mismatch, such as "25" to BIGINT, returns null.
    """
    type_matches = f"schema_of_variant({value}) = '{sql_type}'"
    cast_expr = f"cast({value} AS {sql_type})"
    if sql_type == "STRING":
        return f"if({type_matches} AND {cast_expr} NOT RLIKE '^{MARKER}[-0-9]', {strip_markers(cast_expr)}, NULL)"
    return f"if({type_matches}, {cast_expr}, NULL)"


def parse_exact(text: str) -> str:
    """Parse column `text` into a variant for `canonical_json`; null unless it is one JSON value.

    By default, VARIANT serializes 2.0 as 2, rounds long numbers to doubles, writes lone surrogates
    as ?, and sorts keys by UTF-16 code unit. To avoid this, non-integers, integers over 38 digits
    and lone surrogates are encoded as marked text, and characters above the surrogate range are
    prefixed with a marker so that they sort below it.
    """
    return _parse_single_value(_add_markers(text), f"xxhash64({text})")


def parse_elements(text: str) -> str:
    """Parse the JSON array in `text` into `parse_exact` values, returning null for other input.

    Each element is a separate variant, so the array may exceed the per-variant size limit.
    """
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    with_sentinel = (
        f"concat('[', {_add_markers(text)}, ',[', string(xxhash64({text})), ']]')"
    )
    return let(
        "pair",
        f"from_json({with_sentinel}, 'array<array<variant>>', {options})",
        f"if(try_cast(get(get(pair, 1), 0) AS bigint) = xxhash64({text}), pair[0], NULL)",
    )


def strip_markers(text: str) -> str:
    """Remove `parse_exact` markers from a key, a string or serialized JSON."""
    return f"regexp_replace({text}, r'{MARKER_PATTERN}', '$1$2$3$4')"


def canonical_json(value: str) -> str:
    """Serialize a `parse_exact` value, or any value nested in one, to canonical JSON."""
    # Spark writes control characters as uppercase hex escapes, so convert them to lowercase.
    tokens = r"regexp_extract_all(printed, r'\\u....|\\.|[^\\]+', 0)"
    lowercased = r"if(token RLIKE r'^\\u', translate(token, 'ABCDEF', 'abcdef'), token)"
    normalized = f"array_join(transform({tokens}, token -> {lowercased}), '')"
    return let(
        "printed",
        strip_markers(f"to_json({value})"),
        f"if(contains(printed, 'u00'), {normalized}, printed)",
    )


def scalar_text(value: str) -> str:
    """Serialize a `parse_exact` string or integer to JSON. Other types yield an empty string."""
    return f"""CASE WHEN schema_of_variant({value}) IN ('STRING', 'BIGINT')
        THEN {strip_markers(f"to_json({value})")} WHEN {value} IS NOT NULL THEN '' END"""


def json_type(value: str) -> str:
    """Return the JSON type of a `parse_exact` value, distinguishing 'integer' from 'number'."""
    return f"""CASE regexp_extract(schema_of_variant({value}), '^[A-Z]+', 0)
        WHEN 'VOID' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'DECIMAL' THEN 'integer'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'STRING' THEN CASE WHEN string({value}) RLIKE '^{MARKER}-?[0-9]+$' THEN 'integer'
            WHEN string({value}) RLIKE '^{MARKER}[-0-9]' THEN 'number' ELSE 'string' END
        END"""


def _add_markers(text: str) -> str:
    """Add `parse_exact` markers to a JSON string column, skipping rewrites that cannot apply."""
    # Rewrite escaped backslashes as Unicode escapes so every remaining backslash starts an escape.
    backslash = "concat(repeat(chr(92), 2), 'u005c')"
    escaped = rf"regexp_replace({text}, r'\\\\', {backslash})"
    escaped = f"regexp_replace({escaped}, r'{HIGH_CHARACTER}', '{MARKER}$0')"
    escaped = f"regexp_replace({escaped}, r'{LONE_SURROGATE}', concat('{MARKER}', {backslash}, '$1'))"
    is_plain_ascii = (
        f"octet_length({text}) = length({text}) AND NOT contains({text}, chr(92))"
    )

    token_pattern = f"r'(?s){_OTHER_TOKENS}|{_INEXACT_NUMBER}'"
    tokens = f"regexp_extract_all(if({is_plain_ascii}, {text}, {escaped}), {token_pattern}, 0)"
    marked_number = f"""concat('"{MARKER}', {_normalize_number("piece")}, '"')"""
    rewritten_token = f"if({matches('piece', _INEXACT_NUMBER)}, {marked_number}, piece)"
    return f"array_join(transform({tokens}, piece -> {rewritten_token}), '')"


def _normalize_number(number: str) -> str:
    """Normalize a non-integer to a form like 0.0, 120.5, 0.003 or 1205e30. Keep integers as is."""

    def extract(pattern: str) -> str:
        return f"regexp_extract({number}, r'{pattern}')"

    significand = f"replace({extract(r'^-?([0-9.]*[1-9])?')}, '.')"
    exponent = f"concat({extract('[eE](-)')}, '0', {extract('[eE][+-]?0*(.*)')})"
    parts = f"""struct(
        concat({extract("^(-)")}, trim(LEADING '0' FROM {significand})) AS digits,
        try_cast({exponent} AS decimal({EXPONENT_DIGITS}, 0))
            + (length({extract("([0-9]+)")}) - length({significand})) AS power)"""
    scientific = "concat(n.digits, 'e', string(n.power))"
    fixed_point = f"cast({scientific} AS decimal({WHOLE_DIGITS + FRACTION_DIGITS}, {FRACTION_DIGITS}))"
    normalized = rf"""CASE WHEN n.digits IN ('', '-') THEN '0.0'
        WHEN n.power IS NULL OR NOT {number} RLIKE '[.eE]' THEN {number}
        WHEN n.power < -{FRACTION_DIGITS} THEN {scientific}
        WHEN n.power > {WHOLE_DIGITS} - length(replace(n.digits, '-')) THEN {scientific}
        ELSE regexp_replace(string({fixed_point}), r'(\.[0-9]+?)0*$', '$1') END"""
    return let("n", parts, normalized)


def _parse_single_value(text: str, sentinel: str) -> str:
    """Parse exactly one JSON value, returning null if there is trailing content.

    Spark's parser ignores everything after the first value. The text is therefore wrapped in an
    array with an unpredictable numeric sentinel, which must parse intact as the second element.
    """
    return let(
        "pair",
        f"try_parse_json(concat('[', {text}, ',', string({sentinel}), ']'))",
        f"if(try_variant_get(pair, '$[1]', 'bigint') = {sentinel},"
        " try_variant_get(pair, '$[0]'), NULL)",
    )
