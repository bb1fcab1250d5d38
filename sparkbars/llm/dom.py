"""Parse possibly malformed HTML into trees of elements, text blocks and the inline phrases within those blocks."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# The node kinds that the features distinguish, and the tags of each. All other tags are inline, as in a browser.
TAGS_BY_KIND = {
    "container": "div address center details summary hgroup hr legend optgroup search area col colgroup embed track",
    "text": "",
    "phrase": "",
    "section": "section",
    "landmark": "article main",
    "furniture": "nav aside footer header menu dialog",
    "form": "form fieldset",
    "control": "input button select option label",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quotation": "blockquote pre figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
}

TOKEN_BUCKETS = 1 << 20

_VOID_TAGS = frozenset("area col embed hr input track".split())
_IGNORED_TAGS = frozenset("base body head html img link meta param source wbr".split())
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NESTABLE_SKIPPED_TAGS = "svg template".split()
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])([^>]*+)>?", re.I)
    for tag in _NESTABLE_SKIPPED_TAGS
} | {tag: re.compile(rf"<(/){tag}(?=[\s/>])([^>]*+)>?", re.I) for tag in _RAW_TEXT_TAGS}
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")

# The open elements that each of these start tags implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
    "option": "option",
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?|\Z)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(TAGS_BY_KIND)}
_KIND_ID_BY_TAG = {
    tag: _KIND_IDS[kind] for kind, tags in TAGS_BY_KIND.items() for tag in tags.split()
}


class AttributeFeatures(NamedTuple):
    """Features of an element's attributes: hashed tokens for full class and id names and their words, plus flags."""

    names: tuple[int, ...] = ()
    class_words: tuple[int, ...] = ()
    id_words: tuple[int, ...] = ()
    hidden: bool = False
    wanted: bool = False
    unwanted: bool = False

    @classmethod
    def of(cls, tag: str, attributes: str) -> AttributeFeatures:
        """Extract features from a start tag. `role`, `itemprop` and custom element names are treated as classes."""
        attrs = {
            name.lower(): value.lstrip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        classes = " ".join(
            [
                tag * ("-" in tag),
                *(attrs.get(name, "") for name in ("class", "role", "itemprop")),
            ]
        )
        identifiers = (
            f"{attrs.get('id', '')} {attrs.get('aria-label', '').replace(' ', '-')}"
        )
        return cls(
            _hash_tokens(f"={name}" for name in f"{classes} {identifiers}".split()),
            _hash_tokens(_NAME_WORD_PATTERN.findall(classes)),
            _hash_tokens(_NAME_WORD_PATTERN.findall(identifiers)),
            "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
            attrs.get("data-main-text") == "yes",
            attrs.get("data-main-text", "yes") != "yes",
        )


class DomForest:
    """The nodes of several pages in document order. A root is its own parent, and subtree i ends before `end[i]`.

    A text block is the text between two block-level tags, with character references decoded. Its children are phrases:
    the spans inside inline elements that have attribute features, such as a class or a hidden flag. Scripts, styles,
    comments and the page title are excluded. Each node's `naming` is an index into `namings`, the shared list of
    `AttributeFeatures`.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        parser = _Parser()
        for html in pages:
            parser.read(html)
        self.texts = parser.texts
        self.namings = parser.namings
        self._sources = parser.sources
        self._spans = parser.spans
        columns = np.array(parser.nodes, np.int64).T.copy()
        (
            self.parent,
            self.end,
            self.depth,
            self.kind,
            self.naming,
            self.length,
            self.linked,
            self.stops,
        ) = columns
        self.chars = self.length * self.is_a("text")
        self.index = np.arange(len(self.parent))
        self.root = self.nearest(self.parent == self.index)

    def is_a(self, *kinds: str) -> np.ndarray:
        return np.array([kind in kinds for kind in TAGS_BY_KIND])[self.kind]

    def has(self, field: str) -> np.ndarray:
        """Return a mask of the nodes whose `AttributeFeatures` have `field` set or non-empty."""
        return np.array([bool(getattr(features, field)) for features in self.namings])[
            self.naming
        ]

    def text_of(self, block: int, keep_mask: np.ndarray) -> str:
        """Return a block's text with the phrases outside `keep_mask` removed and whitespace collapsed."""
        if block not in self._sources:
            return self.texts[block]
        source = self._sources[block]
        pieces = []
        position = 0
        for start, end in sorted(
            self._spans[node]
            for node in range(block + 1, self.end[block])
            if not keep_mask[node]
        ):
            pieces.append(source[position:start])
            position = max(position, end)
        return " ".join("".join([*pieces, source[position:]]).split())

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def children_sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.parent != self.index), len(values)
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor in `mask`, including itself, or its root if there is none."""
        ancestors = np.where(mask, self.index, self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node on its page, breaking ties by document order."""
        best = np.zeros(len(scores), np.int64)
        np.maximum.at(
            best, self.root, scores.astype(np.int64) << 32 | (len(scores) - self.index)
        )
        return len(scores) - (best[self.root] & 0xFFFFFFFF)

    def holds(self, nodes: np.ndarray) -> np.ndarray:
        return (self.index <= nodes) & (nodes < self.end)

    def headline(self) -> np.ndarray:
        """Return the h1 with the most text on each node's page, or else the root. Link text counts only in a landmark."""
        is_outside_landmark = self.nearest(self.is_a("landmark")) == self.root
        return self.best_of_page(
            self.subtree_sum(self.chars - self.linked * is_outside_landmark)
            * self.is_a("headline")
        )


class _Parser:
    """Parses pages into the node rows of a `DomForest` in linear time."""

    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.namings = [AttributeFeatures()]
        self.sources: dict[int, str] = {}
        self.spans: dict[int, tuple[int, int]] = {}
        self._numbers: dict[tuple[str, str], int] = {}
        self._open: list[tuple[str, int]] = []
        self._open_counts: Counter[str] = Counter()
        self._start_block()

    def read(self, html: str) -> None:
        self._open_element("", 0)
        html = html.removeprefix("\ufeff")
        position = 0
        in_link = False
        while position < len(html):
            markup = _MARKUP_PATTERN.search(html, position)
            if data := html[position : markup.start() if markup else None]:
                self._write(_decode_references(data) if "&" in data else data, in_link)
            if not markup:
                break
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag == "a" or closing and tag in _KIND_ID_BY_TAG:
                in_link = not closing and "href" in attributes.lower()
            if tag == "br":
                self._write(" ", False)
            elif closing:
                self._end_tag(tag)
            elif tag in _SKIPPED_TAG_PATTERNS:
                position = _find_skipped_element_end(tag, attributes, html, position)
            else:
                self._start_tag(
                    tag,
                    self._naming(tag, attributes) if attributes or "-" in tag else 0,
                )
        self._end_block()
        while self._open:
            self._close()

    def _start_tag(self, tag: str, features_id: int) -> None:
        if tag not in _KIND_ID_BY_TAG:
            self._inline.setdefault(tag, []).append((self._written, features_id))
            return
        enclosing = sorted(
            (start, name, inline_features_id)
            for name, stack in self._inline.items()
            for start, inline_features_id in stack
            if inline_features_id
        )
        self._end_block()
        while (
            self._open[-1][0] == "p"
            or tag in _IMPLIED_END_TAGS
            and self._open[-1][0] in _IMPLIED_END_TAGS[tag].split()
        ):
            self._close()
            enclosing = []
        # An inline element with attribute features is promoted to a container when it wraps block elements.
        for _, name, inline_features_id in enclosing:
            self._open_element(name, inline_features_id)
        self._open_element(tag, features_id)
        if tag in _VOID_TAGS:
            self._close()

    def _end_tag(self, tag: str) -> None:
        if self._inline.get(tag):
            self._end_inline(tag)
        elif self._open_counts[tag] or tag in _KIND_ID_BY_TAG:
            self._end_block()
            while self._open_counts[tag] and self._close() != tag:
                continue

    def _end_inline(self, tag: str) -> None:
        start, features_id = self._inline[tag].pop()
        if features_id and start < self._written:
            self._phrases.append((start, self._written, features_id))

    def _write(self, text: str, in_link: bool) -> None:
        self._pieces.append(text)
        self._written += len(text)
        self._linked += len(text) * in_link

    def _start_block(self) -> None:
        self._pieces, self._phrases, self._inline, self._written, self._linked = (
            [],
            [],
            {},
            0,
            0,
        )

    def _end_block(self) -> None:
        source = "".join(self._pieces)
        if text := " ".join(source.split()):
            punctuation_count = text.count(".") + text.count(",")
            block = self._add(
                self._open[-1][1],
                _KIND_IDS["text"],
                0,
                len(text),
                min(self._linked, len(text)),
                punctuation_count,
            )
            self.texts[block] = text
            for tag, unclosed in self._inline.items():
                while unclosed:
                    self._end_inline(tag)
            for start, end, features_id in self._phrases:
                self.spans[
                    self._add(block, _KIND_IDS["phrase"], features_id, end - start)
                ] = (start, end)
                self.sources[block], self.nodes[block][1] = source, len(self.nodes)
        self._start_block()

    def _add(
        self,
        parent: int | None,
        kind: int,
        features_id: int,
        length: int = 0,
        link_chars: int = 0,
        punctuation_count: int = 0,
    ) -> int:
        node = len(self.nodes)
        parent, depth = (
            (node, 0) if parent is None else (parent, self.nodes[parent][2] + 1)
        )
        self.nodes.append(
            [
                parent,
                node + 1,
                depth,
                kind,
                features_id,
                length,
                link_chars,
                punctuation_count,
            ]
        )
        self.texts.append("")
        return node

    def _open_element(self, tag: str, features_id: int) -> None:
        parent = self._open[-1][1] if self._open else None
        self._open.append(
            (
                tag,
                self._add(
                    parent,
                    _KIND_ID_BY_TAG.get(tag, _KIND_IDS["container"]),
                    features_id,
                ),
            )
        )
        self._open_counts[tag] += 1

    def _close(self) -> str:
        tag, node = self._open.pop()
        self.nodes[node][1] = len(self.nodes)
        self._open_counts[tag] -= 1
        return tag

    def _naming(self, tag: str, attributes: str) -> int:
        if (tag, attributes) not in self._numbers:
            features = AttributeFeatures.of(tag, attributes)
            self._numbers[tag, attributes] = len(self.namings) * any(features)
            self.namings += [features] * any(features)
        return self._numbers[tag, attributes]


def _hash_tokens(tokens: Iterable[str]) -> tuple[int, ...]:
    return tuple(zlib.crc32(token.lower().encode()) % TOKEN_BUCKETS for token in tokens)


def _find_skipped_element_end(
    tag: str, attributes: str, html: str, position: int
) -> int:
    """Return the end offset of a skipped element. Only `svg` can self-close, and only `svg` and `template` can nest."""
    if tag == "svg" and _SELF_CLOSING_PATTERN.search(attributes):
        return position
    depth = 1
    for match in _SKIPPED_TAG_PATTERNS[tag].finditer(html, position):
        depth += -1 if match[1] else not _SELF_CLOSING_PATTERN.search(match[2])
        if not depth:
            return match.end()
    return len(html)


def _decode_references(data: str) -> str:
    try:
        return unescape(data)
    except ValueError:
        # Raised for a numeric reference with thousands of digits, which is not a valid code point.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", data))
