"""Regular expressions for JSON with a known schema, allowing any key order and whitespace.

They validate keys and values. Commas and colons are validated by the downstream parser.
"""

from collections.abc import Collection

_SPACE = r"[ \t\n\r]*+"
_SEPARATOR = r"[,:\s]*+"


def document(value_pattern: str) -> str:
    """Build a pattern for a JSON document containing a single value."""
    return f"{_SPACE}{value_pattern}{_SPACE}"


def array(element_pattern: str, max_items: int) -> str:
    """Build a pattern for an array of 1 to `max_items` elements."""
    return rf"\[{_SEPARATOR}(?:{element_pattern}{_SEPARATOR}){{1,{max_items}}}+\]"


def closed_object(patterns: dict[str, str], optional: Collection[str] = ()) -> str:
    """Build a pattern for an object whose fields match `patterns`, with no additional keys.

    Required fields are only counted, so a duplicate key can mask a missing one. Callers must rule
    this out by checking that all required fields are present after parsing.
    """
    fields = {
        key: f'"{key}"{_SEPARATOR}(?:{pattern}){_SEPARATOR}'
        for key, pattern in patterns.items()
    }
    optional_pattern = "".join(
        f'(?:{fields.pop(key)}(?!(?s:.*)"{key}"))?' for key in optional
    )
    required_pattern = "|".join(fields.values())
    return rf"\{{{_SEPARATOR}{optional_pattern}(?:(?:{required_pattern}){optional_pattern}){{{len(fields)}}}+\}}"
