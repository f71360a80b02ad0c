"""Extract features for each DOM node from a page's markup, link density and text distribution."""

import re
import zlib
from enum import IntEnum
from functools import lru_cache

import numpy as np

from tallybook.llm import dom
from tallybook.llm.tree_model import NodeFeatures, Forest, TreeModel

# Tag names, roles and class or id keywords that identify the sections of a page.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion foot footer form header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
MAIN_NAMES = frozenset(["content", "main"])
ARTICLE_NAMES = frozenset(["article", "entry", "post", "story"])
# Classes with these prefixes describe the page or article rather than the element's role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_NAME_FEATURES, _NAME_SLOTS = 4, 1 << 12
_MEASURES, _LEVELS = 5, 16
_KINDS = _TEXT, _PARAGRAPH, _CONTAINER = range(3)


class MarkupHint(IntEnum):
    NONE, FURNITURE, MAIN, ARTICLE = range(4)


class Zone(IntEnum):
    """A node's page region. CORE and RIM apply when the markup does not identify the article."""

    FURNITURE, HEADLINE, ARTICLE, OUTSIDE, CORE, RIM = range(6)


# Prior log odds that a node in each zone is content.
_ZONE_PRIORS = {
    Zone.FURNITURE: -8,
    Zone.HEADLINE: 8,
    Zone.ARTICLE: 6,
    Zone.OUTSIDE: -6,
    Zone.CORE: 2,
    Zone.RIM: -2,
}


class Pages:
    """The DOM nodes of a batch of pages, with the text and link text lengths of each subtree."""

    def __init__(self, html: list[str]):
        nodes = dom.Nodes(html)
        self.texts = nodes.texts
        self.forest = Forest(
            np.array(nodes.parents, np.int64), np.array(nodes.depths, np.int64)
        )
        self.page = np.cumsum(self.forest.depths == 0) - 1
        self.tags = np.array(nodes.tags, object)
        features = np.array(
            list(map(_element_features, nodes.tags, nodes.attributes)), np.int64
        )
        features = features.reshape(-1, 2 + _NAME_FEATURES)
        self.kinds = features[:, 0]
        self.marks = features[:, 1]
        self.names = features[:, 2:]
        self.is_text = self.kinds == _TEXT
        link_chars = np.array(nodes.link_chars, np.int64)
        self.own_prose = np.fromiter(map(len, nodes.texts), np.int64) - link_chars
        self.prose, self.linked = self.forest.below(self.own_prose), self.forest.below(
            link_chars
        )

    def zones(self, hints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's zone and whether the markup hints identify an article on its page."""
        is_boilerplate = self._furniture(hints)
        hints = np.where(is_boilerplate | (self.prose == 0), MarkupHint.NONE, hints)
        in_article = self._article(hints)
        has_article = self._page_max(in_article)
        in_headline = self.forest.within(self.tags == "h1")
        in_headline &= self.forest.within(hints >= MarkupHint.MAIN) | ~is_boilerplate
        is_content = (
            np.where(has_article, in_article, self._core(is_boilerplate))
            & ~is_boilerplate
            | in_headline
        )
        is_content = self.forest.below(is_content) > 0
        zones = np.select(
            [
                in_headline,
                is_content & has_article,
                is_content,
                is_boilerplate,
                has_article,
            ],
            [Zone.HEADLINE, Zone.ARTICLE, Zone.CORE, Zone.FURNITURE, Zone.OUTSIDE],
            Zone.RIM,
        )
        return zones, has_article

    def evidence(self, ignore_markup: bool = False) -> NodeFeatures:
        """Build features for all nodes. `ignore_markup` omits markup hints and name hashes."""
        zones, has_article = self.zones(
            np.zeros_like(self.marks) if ignore_markup else self.marks
        )
        total_chars = (self.prose + self.linked).clip(1)
        headlines_seen = np.cumsum(self.tags == "h1")
        headlines_seen -= headlines_seen[self.forest.roots][self.page]
        measures = [
            zones,
            4 * self.linked // total_chars,
            np.log2(total_chars).astype(np.int64).clip(max=_LEVELS - 1),
            8 * self.prose // self._page_max(self.prose).clip(1),
            (headlines_seen == 0) & (self._page_max(headlines_seen) > 0),
        ]
        feature_indices = [
            _feature_index(has_article, self.kinds, *item)
            for item in enumerate(measures)
        ]
        features = np.column_stack(
            feature_indices if ignore_markup else [*feature_indices, self.names]
        )
        return NodeFeatures(self.forest, features, self.kinds)

    def _page_max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.forest.roots)[self.page]

    def _holds(self, tag: str) -> np.ndarray:
        return self.forest.below(self.tags == tag) > 0

    def _furniture(self, hints: np.ndarray) -> np.ndarray:
        """Flag nodes in link lists, or in boilerplate elements that do not wrap the article."""
        text_ratio = self.prose / self._page_max(self.prose).clip(1)
        has_headline = self._holds("h1")
        contains_article = self.forest.below(hints >= MarkupHint.MAIN) > 0
        wraps_article = (has_headline & self._holds("p") & (text_ratio > 0.5)) | (
            contains_article & (text_ratio > 0.95)
        )
        hinted_boilerplate = (
            (hints == MarkupHint.FURNITURE) & ~wraps_article & ~self._holds("main")
        )
        is_link_list = (
            (self.kinds == _CONTAINER)
            & (self.linked > 4 * self.prose)
            & (text_ratio <= 0.5)
        )
        return self.forest.within(
            hinted_boilerplate | is_link_list & ~has_headline & ~contains_article
        )

    def _article(self, hints: np.ndarray) -> np.ndarray:
        """Flag nodes in the elements with a page's most specific content hint, excluding teasers."""
        text_chars = self.prose * (hints >= MarkupHint.MAIN)
        has_headline_and_body = self._holds("h1") & self._holds("p")
        hints = hints * (
            (4 * text_chars >= self._page_max(text_chars)) | has_headline_and_body
        )
        return self.forest.within(
            (hints >= MarkupHint.MAIN) & (hints == self._page_max(hints))
        )

    def _core(self, is_boilerplate: np.ndarray) -> np.ndarray:
        """Flag nodes in the deepest container with over 2/3 of the body text (1/4 if it has an h1)."""
        text_chars = self.own_prose * ~is_boilerplate
        paragraph_chars = text_chars * self.forest.within(self.tags == "p")
        subtree_chars = self.forest.below(
            np.where(self._page_max(paragraph_chars) > 0, paragraph_chars, text_chars)
        )
        text_ratio = subtree_chars / self._page_max(subtree_chars).clip(1)
        is_candidate = (self.kinds == _CONTAINER) & (
            text_ratio > np.where(self._holds("h1"), 1 / 4, 2 / 3)
        )
        depth = (self.forest.depths + 1) * is_candidate
        return self.forest.within(is_candidate & (depth == self._page_max(depth)))


def prior_model() -> TreeModel:
    """Build the untrained model from zone priors and a penalty for content inside non-content."""
    weights = np.zeros(_feature_index(2, 0, 0, 0))
    for zone, log_odds in _ZONE_PRIORS.items():
        weights[
            [
                _feature_index(has_article, kind, 0, zone)
                for has_article in (0, 1)
                for kind in _KINDS
            ]
        ] = log_odds
    return TreeModel(weights, np.tile([[0.0, -3.0], [-0.5, 0.0]], (len(_KINDS), 1, 1)))


def _feature_index(has_article, kind, measure, level):
    """Return the weight index of a measure's level, distinct for each node kind and `has_article`."""
    return (
        _NAME_SLOTS
        + ((has_article * len(_KINDS) + kind) * _MEASURES + measure) * _LEVELS
        + level
    )


@lru_cache(maxsize=4096)
def _element_features(tag: str, attributes: str) -> tuple[int, ...]:
    """Return an element's kind, markup hint, and hashes of its tag, role, id and class."""
    parsed_attributes = dom.parse_attributes(attributes)
    names = [tag, *(parsed_attributes.get(key, "") for key in ("role", "id", "class"))]
    semantic_names = [
        name
        for name in " ".join(names).split()
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    words = {
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(semantic_names))
    }
    kind = (
        _TEXT
        if tag == dom.TEXT
        else _PARAGRAPH if tag in dom.PARAGRAPHS else _CONTAINER
    )
    hint = MarkupHint.NONE
    if tag != "body" and words & BOILERPLATE_NAMES:
        hint = MarkupHint.FURNITURE
    elif tag != "body" and kind == _CONTAINER and words & (ARTICLE_NAMES | MAIN_NAMES):
        hint = MarkupHint.ARTICLE if words & ARTICLE_NAMES else MarkupHint.MAIN
    normalized_names = (
        re.sub(r"\d+", "", name).encode(errors="replace") for name in names
    )
    return (
        kind,
        int(hint),
        *(zlib.crc32(name, n) % _NAME_SLOTS for n, name in enumerate(normalized_names)),
    )
