"""Parse a batch of possibly malformed HTML pages into a forest of block elements and text nodes.

Inline tags do not create nodes. Content that a browser would not render as text is dropped.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

ROOT, TEXT = "#root", "#text"

# HTML block elements: PARAGRAPHS hold text, and CONTAINERS group other blocks.
PARAGRAPHS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
CONTAINERS = frozenset(
    """article aside body center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol search section table tbody td tfoot th thead tr ul""".split()
)
_BLOCKS = PARAGRAPHS | CONTAINERS
# Raw text elements (content is not markup), skipped elements, and void elements (no content).
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open `p`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (/?) ([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_MAYBE_INVISIBLE = re.compile("hidden|none", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Nodes:
    """DOM nodes stored as parallel lists in document order. Each page starts with a ROOT (parent -1).

    TEXT nodes hold their text with HTML entities decoded and whitespace collapsed to single spaces.
    """

    def __init__(self, pages: Iterable[str]):
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.tags: list[str] = []
        self.attributes: list[str] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        for page in pages:
            self._read(page)

    def _read(self, page: str) -> None:
        self._open, self._open_tags, self._link_depth = [], Counter(), 0
        self._enter(ROOT, "")
        fragments, link_chars = [], 0
        for text, is_closing, tag, attributes in _visible_tokens(page):
            if text:
                fragments.append(html.unescape(text))
                link_chars += len(text) if self._link_depth else 0
            if tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
            elif tag in _BLOCKS or tag in ("br", "hr", ROOT):
                if block_text := " ".join("".join(fragments).split()):
                    self._add(TEXT, "", block_text, min(link_chars, len(block_text)))
                fragments, link_chars = [], 0
                if is_closing:
                    self._leave(tag)
                elif tag not in _VOID_TAGS:
                    while (open_tag := self.tags[self._open[-1]]) in (
                        "p",
                        *_IMPLIED_END_TAGS.get(tag, ()),
                    ):
                        self._leave(open_tag)
                    self._enter(tag, attributes)

    def _add(
        self, tag: str, attributes: str, text: str = "", link_chars: int = 0
    ) -> None:
        self.parents.append(self._open[-1] if self._open else -1)
        self.depths.append(len(self._open))
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)
        self.link_chars.append(link_chars)

    def _enter(self, tag: str, attributes: str) -> None:
        self._add(tag, attributes)
        self._open.append(len(self.tags) - 1)
        self._open_tags[tag] += 1

    def _leave(self, tag: str) -> None:
        """Close the innermost open `tag` element, if any, along with its open descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self.tags[self._open.pop()]
            self._open_tags[closed_tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _visible_tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is_closing, tag, attributes) per tag, ending with a closing ROOT token."""
    pos, unclosed_tags = 0, set()
    while match := _MARKUP.search(page, pos):
        closing_slash, tag, attributes = match.groups("")
        text = page[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        if (
            not closing_slash
            and tag not in unclosed_tags
            and _is_hidden(tag, attributes)
        ):
            end = _find_element_end(tag, page, pos)
            if end is not None or tag in _RAW_TEXT_TAGS:
                pos = end or len(page)
                tag = "br" if tag in _BLOCKS else ""
            else:
                unclosed_tags.add(tag)
        yield text, bool(closing_slash), tag, attributes
    yield page[pos:], True, ROOT, ""


def _is_hidden(tag: str, attributes: str) -> bool:
    if tag in _RAW_TEXT_TAGS or tag in _SKIPPED_TAGS:
        return not attributes.endswith("/")
    if (
        tag in _VOID_TAGS
        or tag in ("html", "body")
        or not _MAYBE_INVISIBLE.search(attributes)
    ):
        return False
    parsed_attributes = parse_attributes(attributes)
    return "hidden" in parsed_attributes or bool(
        _INVISIBLE.search(parsed_attributes.get("style", ""))
    )


def _find_element_end(tag: str, page: str, content_start: int) -> int | None:
    """Return the offset just past the element's closing tag, or None if it is never closed."""
    depth = 1
    for match in re.compile(rf"(?i)<(/?){re.escape(tag)}(?=[\s/>])[^<>]*>?").finditer(
        page, content_start
    ):
        depth += -1 if match[1] else tag not in _RAW_TEXT_TAGS
        if not depth:
            return match.end()
    return None
