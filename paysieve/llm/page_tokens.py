"""Tokenize an HTML page into elements and text blocks for template detection.

Each token is a hash of the node's path from the root, so the same tag or text gets a different token under a
different path. The parser runs in linear time and recovers from malformed markup roughly as browsers do.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from xxhash import xxh64_intdigest

# HTML tags grouped by role. Any other tag, such as div or td, is a container.
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small
    source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set("area base br col embed hr input link meta param track".split())
PARAGRAPH_TAGS = set("p h1 h2 h3 h4 h5 h6 pre".split())
_TEXT_STRUCTURE_TAGS = PARAGRAPH_TAGS | set(
    "address blockquote dd dl dt figcaption figure li ol ul".split()
)
_CONTENT_TAGS = {"article", "main"}
_PAGE_LAYOUT_TAGS = {"aside", "footer", "header", "nav"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog discussion footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply share sidebar signup social
    sponsor sponsored subscribe toolbar trending""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]) .*? (?:</\1\s*>|\Z)
           | [!?][^>]*+>?
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Attribute fragments that do not identify the element: serial numbers and state classes such as has-sidebar.
_VOLATILE_ATTRIBUTE_PARTS = re.compile(r"\d{3,}|\b(?:has|with|no|tag|category)-\S+")


@dataclass(slots=True)
class Node:
    """An element or a text block. `parent` and `container` are indices into the page's node list."""

    token: int
    parent: int
    container: int
    tag: str = ""
    text: str = ""
    unlinked_chars: int = 0
    is_furniture: bool = False
    in_content: bool = False
    is_anonymous: bool = False


class PageParser:
    """Reusable HTML parser that caches parsed attributes across pages."""

    def __init__(self) -> None:
        self._described: dict[str, tuple[str, bool, bool]] = {}

    def read(self, page: str) -> list[Node]:
        """Parse a page and return the root node, followed by its elements and text blocks in document order."""
        self._nodes, self._open, self._open_tags, self._siblings = (
            [Node(0, -1, 0)],
            [0],
            Counter(),
            Counter(),
        )
        text_parts = []
        unlinked_parts = []
        in_link = False
        hidden_inline_tag = None
        segments = _MARKUP.split(page) + [None, "", "br", ""]
        for text, is_end_tag, tag, attributes in zip(
            segments[::5], segments[2::5], segments[3::5], segments[4::5]
        ):
            if text and not hidden_inline_tag:
                text_parts.append(
                    html.unescape(_OVERLONG_CHARREF.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                if not in_link:
                    unlinked_parts.append(text_parts[-1])
            if tag is None:
                continue
            tag = tag.lower()
            if tag in _INLINE_TAGS:
                in_link = not is_end_tag if tag == "a" else in_link
                if is_end_tag and tag == hidden_inline_tag:
                    hidden_inline_tag = None
                elif tag == "span" and attributes and self._describe(attributes)[1]:
                    hidden_inline_tag = tag
                continue
            if text_parts:
                self._add_block("".join(text_parts), "".join(unlinked_parts))
            text_parts = []
            unlinked_parts = []
            hidden_inline_tag = None
            if is_end_tag:
                self._close(tag)
                in_link = False
            elif tag not in _VOID_TAGS:
                self._add_element(tag, attributes)
        return self._nodes

    def _add_block(self, raw_text: str, unlinked: str) -> None:
        """Append a non-blank text block. Separators between links alone do not count as unlinked text."""
        if text := " ".join(raw_text.split()):
            unlinked_chars = min(len(unlinked), len(text)) * (
                unlinked == raw_text or any(map(str.isalnum, unlinked))
            )
            parent_index = self._open[-1]
            parent = self._nodes[parent_index]
            token = _hash_token(text, parent)
            flags = (parent.is_furniture, parent.in_content)
            self._nodes.append(
                Node(
                    token,
                    parent_index,
                    parent.container,
                    "",
                    text,
                    unlinked_chars,
                    *flags,
                )
            )

    def _add_element(self, tag: str, attributes: str) -> None:
        while (
            parent := self._nodes[self._open[-1]]
        ).tag == "p" or parent.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(parent.tag)
        if (
            tag in ("main", "h1")
            and parent.is_furniture
            and not any(map(self._open_tags.get, _PAGE_LAYOUT_TAGS))
        ):
            # An ancestor of <main> or <h1> is a wrapper, not boilerplate, even if it is a form or has a sidebar class.
            for ancestor_index in self._open:
                self._nodes[ancestor_index].is_furniture = False
        name, is_boilerplate, is_header = self._describe(
            "" if tag in ("html", "body") else attributes
        )
        is_boilerplate |= (
            tag in _BOILERPLATE_TAGS
            or (is_header or tag == "header")
            and not parent.in_content
        )
        is_container = tag not in _TEXT_STRUCTURE_TAGS
        node_index = len(self._nodes)
        is_anonymous = is_container and not name and tag != "section"
        if is_anonymous:
            # Anonymous containers can only be distinguished by their position among siblings with the same tag.
            self._siblings[self._open[-1], tag] += 1
            name = self._siblings[self._open[-1], tag]
        flags = (
            is_boilerplate or parent.is_furniture,
            tag in _CONTENT_TAGS or parent.in_content,
            is_anonymous,
        )
        container = node_index if is_container else parent.container
        self._nodes.append(
            Node(
                _hash_token(f"<{tag} {name}", parent),
                self._open[-1],
                container,
                tag,
                "",
                0,
                *flags,
            )
        )
        self._open.append(node_index)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._open_tags[self._nodes[self._open.pop()].tag] -= 1

    def _describe(self, attributes: str) -> tuple[str, bool, bool]:
        """Parse an attribute string into `(name, is_boilerplate, is_header)` and cache the result."""
        if attributes not in self._described:
            values = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE.findall(attributes)
            }
            name = _VOLATILE_ATTRIBUTE_PARTS.sub(
                "", " ".join(values.get(key, "") for key in ("class", "id", "role"))
            ).strip()
            words = set(map(str.lower, re.findall("[A-Z]+[a-z0-9]*|[a-z0-9]+", name)))
            is_hidden = "hidden" in values or "display:none" in values.get(
                "style", ""
            ).replace(" ", "")
            self._described[attributes] = (
                name,
                is_hidden or bool(words & _BOILERPLATE_KEYWORDS),
                "header" in words,
            )
        return self._described[attributes]


def _hash_token(label: str, parent: Node) -> int:
    return xxh64_intdigest(label.encode(), parent.token) >> 1
