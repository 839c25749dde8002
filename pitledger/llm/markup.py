"""Linear-time parser that converts HTML, even if malformed, into tag and text tokens."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Matches a comment, a raw-text element (script, style, etc.), a tag, a declaration, or text.
_TOKEN_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?][^>]*+>?
      | (?P<text>.[^<]*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches a decimal character reference that may exceed Python's integer conversion limit.
# Truncating it to eight significant digits decodes to the same character.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout containers, followed by the full set of block-level elements.
CONTAINER_TAGS = frozenset("html body main article section div center form td".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "p pre blockquote address hr ul ol li dl dt dd table caption thead tbody tfoot tr th "
        "figure figcaption details summary fieldset header footer nav aside menu dialog".split()
    )
)
# Void elements, followed by elements with optional end tags and the tags that close them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# These elements and adverts are always boilerplate, even inside the main content.
_NON_CONTENT_TAGS = frozenset(
    "nav aside form button select dialog template svg canvas object audio video".split()
)
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement sponsored promo".split())
# Semantic tags whose name is used as a hint, like a class name.
_HINT_TAGS = _NON_CONTENT_TAGS | {"menu", "header", "footer"}
# Class prefixes that describe the page rather than the element, e.g. `has-sidebar`.
_STATE_WORDS = frozenset("has with no without tag category".split())
# Generic class suffixes that do not identify the element, e.g. `comments-area`, `ad-slot`.
_LAYOUT_WORDS = frozenset(
    "area banner bar block body box buttons container inner links list section slot widget "
    "left right top bottom".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the character offsets `start` to `end` of its page."""

    name: str
    attributes: str
    start: int
    end: int
    parent: Element | None = None
    # Nearest enclosing block, container, non-cell container and article. Each may be this element.
    block: Element | None = None
    container: Element | None = None
    division: Element | None = None
    article: Element | None = None
    in_main: bool = False
    in_cell: bool = False
    in_link: bool = False
    in_code: bool = False
    # Whether the element is or contains the page's headline or main element.
    has_landmark: bool = False
    # Semantic hints from the tag name, classes, id and role. Qualifiers are prefixed with `about`.
    hints: frozenset[str] = frozenset()
    # Whether the element is hidden, an advert, a form or similar boilerplate.
    is_insert: bool = False

    @property
    def is_page(self) -> bool:
        return self.name in ("html", "body")


class Token(NamedTuple):
    """A tag of `element` if `text` is None, otherwise decoded text directly inside `element`."""

    at: int
    element: Element
    text: str | None = None
    words: int = 0

    @property
    def size(self) -> int:
        """Multiplier for the token's weight: 1 for a tag, or the word count for text."""
        return 1 if self.text is None else self.words


def _label_hints(label: str) -> list[str]:
    """Extract hints from a class, id or role, e.g. `footer` and `about site` from `site-footer`."""
    words = [part.lower() for part in _NAME_PART_PATTERN.findall(label)]
    if not words or words[0] in _STATE_WORDS:
        return []
    while len(words) > 1 and words[-1] in _LAYOUT_WORDS:
        words.pop()
    return [words[-1], *(f"about {word}" for word in words[:-1])]


def _read_attributes(element: Element) -> None:
    """Parse the element's attributes and set its `hints` and `is_insert`."""
    pairs = _ATTRIBUTE_PATTERN.findall(element.attributes)
    attrs = {name.lower(): value.strip("\"'") for name, value in pairs}
    hints = {element.name} & _HINT_TAGS
    if not (
        element.in_code
        or element.is_page
        or element.name in {*HEADING_TAGS, "tr", "th"}
    ):
        labels = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role")
        ).split()
        hints.update(*map(_label_hints, labels))
    # An article header contains the headline, so only site headers keep the `header` hint.
    if "header" in hints and (
        element.in_main or {f"about {w}" for w in ARTICLE_WORDS} & hints
    ):
        hints.remove("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    element.is_insert = (
        is_hidden or element.name in _NON_CONTENT_TAGS or bool(hints & ADVERT_WORDS)
    )
    if element.is_insert or element.name in BLOCK_TAGS:
        element.hints = frozenset(hints | {"not shown"} if is_hidden else hints)


def _open_element(name: str, attributes: str, pos: int, parent: Element) -> Element:
    element = Element(
        name, attributes, pos, parent.end, parent, has_landmark=name in ("h1", "main")
    )
    element.block = element if name in BLOCK_TAGS else parent.block
    element.container = element if name in CONTAINER_TAGS else parent.container
    element.division = (
        element if name in CONTAINER_TAGS and name != "td" else parent.division
    )
    element.article = element if name == "article" else parent.article
    element.in_main = parent.in_main or name in ("main", "article")
    element.in_cell = parent.in_cell or name == "td"
    element.in_link = parent.in_link or (name == "a" and "href" in attributes.lower())
    element.in_code = parent.in_code or name in ("pre", "code")
    if attributes or name in _HINT_TAGS:
        _read_attributes(element)
    return element


def parse(page: str) -> tuple[list[Element], list[Token]]:
    """Parse a page into its elements (root first) and tokens. Unmatched end tags close nothing."""
    root = current = Element("html", "", -1, len(page))
    root.block = root.container = root.division = root
    elements, tokens, open_tag_counts = [root], [], Counter()

    def close_element(name: str, pos: int) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            closed.end = pos
            open_tag_counts[closed.name] -= 1
            tokens.append(Token(pos, closed))
            if closed.name == name:
                return

    for match in _TOKEN_PATTERN.finditer(page):
        pos, (_, slash, name, attributes, text) = match.start(), match.groups()
        if text is not None:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            tokens.append(Token(pos, current, text, len(text.split())))
        elif name is None:
            continue
        elif open_tag_counts[name := name.lower()] and slash:
            close_element(name, pos)
        else:
            while not slash and name in _IMPLICITLY_CLOSED_BY.get(
                current.block.name, ()
            ):
                close_element(current.block.name, pos)
            elements.append(element := _open_element(name, attributes, pos, current))
            tokens.append(Token(pos, element))
            if not (
                slash
                or name in _VOID_TAGS
                or (name == "svg" and attributes.endswith("/"))
            ):
                current = element
                open_tag_counts[name] += 1
    return elements, tokens
