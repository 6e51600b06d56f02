"""Parse a web page into text blocks and a tree of block-level elements.

The parser tolerates malformed HTML, including missing or unmatched end tags and truncated input.
It runs in linear time and does not recurse, regardless of nesting depth.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|noembed|noframes|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|style", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags grouped by their HTML semantics.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote ul ol dl figure".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article body caption center dd details div dt fieldset figcaption form header hr li main section summary "
        "table tbody td tfoot th thead tr".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object option select svg template video".split()
)
# A block opened directly inside one of these tags does not implicitly close any outer element.
_SCOPE_BOUNDARY_TAGS = frozenset("button object template".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= {
    cell: {"td", "th", "tr"} for cell in ("td", "th")
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# ARIA roles and class/id keywords that indicate boilerplate, followed by keywords that override a match.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_QUALIFIERS = frozenset(
    "category closed disabled enabled has is layout no open tag with without".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())


class ElementHints(NamedTuple):
    """Content classification hints derived from an element's tag and attributes."""

    classes: str = ""
    is_main: bool = False
    is_header: bool = False
    is_furniture: bool = False
    is_suspect: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element whose subtree spans the page's ``blocks[start:end]``.

    ``digest`` is a hash of the subtree's tags and text, excluding attributes.
    """

    tag: str
    marks: ElementHints
    parent: "Element | None"
    start: int
    end: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A run of whitespace-normalized text and the number of its characters inside links."""

    text: str
    link_chars: int
    owner: Element


class Page:
    """A parsed page with its text ``blocks`` and non-empty ``elements`` (root first), both in document order."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self._current = Element("", ElementHints(), None, 0)
        self.elements = [self._current]
        self._open: list[tuple[str, bool, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._muted = 0

        position, after_break = 0, False
        for match in _MARKUP.finditer(source):
            text = source[position : match.start()]
            position = match.end()
            if text:
                self._add_text(text)
            _, slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag == "br":
                self._pieces.append(" ")
                if after_break and not text.strip():
                    self._end_block()
            elif slash:
                self._close(tag)
            elif tag:
                self._enter(tag, attributes)
            after_break = tag == "br"
        self._add_text(source[position:])
        while self._open:
            self._leave()
        self._end_element()
        self.elements = [
            element for element in self.elements if element.end > element.start
        ]

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(text := _unescape(text))
            self._link_chars += len(text.strip()) if self._open_counts["a"] else 0

    def _enter(self, tag: str, attributes: str) -> None:
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ())
            and self._open[-1][0] not in _SCOPE_BOUNDARY_TAGS
        ):
            self._close(self._current.tag)
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        # Most links differ only in their href, so caching each one would evict useful hints from the LRU cache.
        hint_attributes = (
            attributes if tag != "a" or _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        hints = _parse_element_hints(
            tag,
            hint_attributes,
            tag in HEADING_TAGS or self._current.tag in HEADING_TAGS,
        )
        is_excluded = tag in _NON_TEXT_TAGS or hints.is_furniture
        suppresses_text = not is_block and (
            is_excluded or (hints.is_suspect and not self._continues_text(tag))
        )
        self._open.append((tag, is_block, suppresses_text))
        self._open_counts[tag] += 1
        self._muted += suppresses_text
        if is_block:
            self._current = Element(tag, hints, self._current, len(self.blocks))
            self.elements.append(self._current)

    def _continues_text(self, tag: str) -> bool:
        """Return whether the tag is inside code or is a mid-sentence link.

        These are content regardless of class or id, e.g. a ``comment`` span in highlighted code.
        """
        if self._open_counts["pre"] or self._open_counts["code"]:
            return True
        return (
            tag == "a"
            and bool(self._pieces)
            and self._pieces[-1].rstrip()[-1:].isalpha()
        )

    def _close(self, tag: str) -> None:
        if self._open_counts[tag] and (
            tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or not self._open[-1][1]
        ):
            while self._leave() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _leave(self) -> str:
        tag, is_block, suppresses_text = self._open.pop()
        self._open_counts[tag] -= 1
        self._muted -= suppresses_text
        if is_block:
            self._end_element()
        return tag

    def _end_element(self) -> None:
        self._end_block()
        element, self._current = self._current, self._current.parent
        element.end = len(self.blocks)
        if element.parts:
            element.digest = hash_text("\n".join([element.tag, *element.parts]))
            if element.parent:
                element.parent.parts.append(f" {element.digest}")

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._link_chars, self._current))
                self._current.parts.append(text)
            self._pieces, self._link_chars = [], 0


def hash_text(text: str) -> int:
    """Return a 63-bit hash of the text."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits is too long for int() and is not a valid code point.
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


@lru_cache(maxsize=4096)
def _parse_element_hints(tag: str, attributes: str, is_heading: bool) -> ElementHints:
    if tag in ("html", "body"):
        return ElementHints()
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "").lower()
    names = [
        {part.lower() for part in _NAME_PART.findall(name)}
        for name in [*classes.split(), attrs.get("id", "")]
    ]
    # A heading's id is usually a slug of its title, so it can contain boilerplate keywords by coincidence.
    if is_heading and not names[-1] <= _BOILERPLATE_WORDS:
        names.pop()
    names = [parts for parts in names if not parts & _QUALIFIERS]
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    return ElementHints(
        classes,
        is_main="main" in (tag, role) or attrs.get("itemprop") == "articleBody",
        is_header=tag == "header"
        or any("header" in parts and not parts & _ARTICLE_WORDS for parts in names),
        is_furniture=is_hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES,
        is_suspect=tag == "form" or any(parts & _BOILERPLATE_WORDS for parts in names),
    )
