"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

# Tags grouped by layout type. All other elements are inline and only contribute their text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td template tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section table td".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
# Maps each element with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Boilerplate elements are identified by tag, or by a keyword in their class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# Tags and hints that identify inline elements to skip without ending the enclosing text block.
_EMBEDDED_TAGS = frozenset(("audio", "canvas", "object", "select", "svg", "video"))
_EMBEDDED_HINTS = frozenset(
    ("ad", "ads", "adsbygoogle", "advert", "advertisement", "hidden")
)
_QUALIFIERS = frozenset(("category", "has", "no", "tag", "with", "without"))

_MAX_DEPTH = 120
_TAG_BODY = (
    r"""(?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=\s*+"[^"]{0,2000}+"(?=[\s/>])|=)*+"""
)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_TAG_BODY})>"
    r"|<[!?][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{20,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class Node:
    """An element with its `children`, or a text block with an empty `tag`.

    Two nodes can be aligned if they have the same `label`: the tag and first class of an element, or the full
    text of a block. `is_link` marks a block that contains only link text, and `is_furniture` marks boilerplate.
    """

    __slots__ = ("children", "is_furniture", "is_link", "label", "tag")

    def __init__(
        self, tag: str, label: str, is_furniture: bool = False, is_link: bool = False
    ):
        self.tag = tag
        self.label = label
        self.is_furniture = is_furniture
        self.is_link = is_link
        self.children: list[Node] = []

    def blocks(self) -> Iterator[Node]:
        """Yield the text blocks in this node's subtree, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if node.tag:
                stack.extend(reversed(node.children))
            else:
                yield node


def parse_page(markup: str | None) -> Node:
    """Parse a full page into a tree. Malformed HTML never raises, and elements past the depth limit keep only text."""
    builder = _TreeBuilder()
    parts = _MARKUP.split((markup or "").removeprefix("\N{BYTE ORDER MARK}"))
    builder.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and is_end_tag:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        builder.add_text(text)
    builder.end_block()
    return builder.root


def parse_containers(markup: str | None) -> Node:
    """Parse only a page's container elements into a tree, without text. This is much faster than a full parse."""
    builder = _TreeBuilder()
    for _, is_end_tag, tag, attributes in _MARKUP.findall(markup or ""):
        if (tag := tag.lower()) not in _CONTAINER_TAGS:
            continue
        if is_end_tag:
            builder.close(tag)
        else:
            builder.open(tag, attributes)
    return builder.root


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body", "body")
        self._open = [self.root]
        self._too_deep: Counter[str] = Counter()
        self._wrappers: set[Node] = set()
        self._texts: list[str] = []
        self._embedded: list[str] = []
        self._in_link = self._has_plain_text = False

    def add_text(self, text: str) -> None:
        if text and not self._embedded:
            self._texts.append(
                html.unescape(
                    _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            self._has_plain_text = self._has_plain_text or not (
                self._in_link or text.isspace()
            )

    def end_block(self) -> None:
        self._embedded.clear()
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self._open[-1].children.append(
                    Node("", text, is_link=not self._has_plain_text)
                )
            self._texts, self._has_plain_text = [], False

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._open.pop()
            if len(self._open) < _MAX_DEPTH:
                self._too_deep.clear()
                self._add_element(tag, attributes)
            else:
                self._too_deep[tag] += 1
        elif not attributes.endswith("/") and (
            tag in self._embedded[:1] or _is_embedded(tag, attributes)
        ):
            self._embedded.append(tag)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in self._embedded[-1:]:
            self._embedded.pop()
        elif len(self._open) == _MAX_DEPTH and self._too_deep[tag]:
            self.end_block()
            self._too_deep[tag] -= 1
        elif tag in _BLOCK_TAGS:
            self.end_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    del self._open[depth:]
                    break

    def _add_element(self, tag: str, attributes: str) -> None:
        label, hints = (
            _parse_label_and_hints(tag, attributes) if attributes else (tag, set())
        )
        if tag in _BOILERPLATE_TAGS:
            hints.add(tag)
        # A header inside an article contains the headline, so it is not boilerplate.
        if "header" in hints and any(
            node.tag in ("article", "main") for node in self._open
        ):
            hints.remove("header")
        element = Node(tag, label, is_furniture=bool(hints))
        self._open[-1].children.append(element)
        self._open.append(element)
        if hints == {"form"} or (
            hints == {"sidebar"} and "sidebar" not in label.lower() and "." in label
        ):
            self._wrappers.add(element)
        if tag in ("article", "main", "h1"):
            self._acquit_layout(tag)

    def _acquit_layout(self, tag: str) -> None:
        """Clear the boilerplate flag on layout wrappers around `main` or an article headline, regardless of keywords.

        For a form, or a container with `sidebar` only as a secondary class, enclosing any article is sufficient.
        """
        content_depths = [
            depth
            for depth, node in enumerate(self._open)
            if node.tag in ("article", "main")
        ]
        if not content_depths or (
            tag == "h1" and self._open[content_depths[-1]].tag == "main"
        ):
            return
        for node in self._open[: content_depths[-1] + 1]:
            if node.tag not in ("aside", "footer", "nav", "template") and (
                tag != "article" or node in self._wrappers
            ):
                node.is_furniture = False


def _is_embedded(tag: str, attributes: str) -> bool:
    return tag in _EMBEDDED_TAGS or bool(
        attributes and _EMBEDDED_HINTS & _parse_label_and_hints(tag, attributes)[1]
    )


def _parse_label_and_hints(tag: str, attributes: str) -> tuple[str, set[str]]:
    """Return an element's label and the boilerplate hints found in its attributes."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hints = set()
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if _QUALIFIERS.isdisjoint(words):
            hints.update(_BOILERPLATE_KEYWORDS.intersection(words))
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        hints.add("hidden")
    return (
        ".".join([tag, *re.sub(r"\d", "", values.get("class", "")).split()[:1]]),
        hints,
    )
