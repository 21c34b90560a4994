"""Parse an HTML page into text runs and their enclosing elements, tolerating malformed markup."""

import re
from html import unescape

from xxhash import xxh3_64_intdigest

# Marks block boundaries in a page's text runs. It counts as whitespace.
BLOCK_BREAK = "\N{PARAGRAPH SEPARATOR}"

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|iframe|noframes)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\b[^>]*+>|\Z)
      | [!?][^>]*+>?
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# A numeric character reference far outside the Unicode range, too long for Python to parse safely.
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Standard HTML tag names, grouped by parsing and layout behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i nobr s small strike strong tt u".split()
)
_CLOSED_BY_START_OF = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}


class Element:
    """An HTML element whose subtree spans the text runs from ``first`` to ``end`` (exclusive)."""

    __slots__ = (
        """tag attributes parent block first end parts digest chars own_chars link_chars
        has_main has_article has_title has_heading has_paragraph""".split()
    )

    def __init__(self, tag: str, attributes: str, parent: "Element | None", first: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.first = first
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.parts = [tag]
        self.chars = self.own_chars = self.link_chars = 0
        self.has_main = tag == "main"
        self.has_title = tag == "h1"
        self.has_paragraph = tag == "p"
        self.has_article = tag == "article"
        self.has_heading = tag in HEADINGS


class Page:
    """A parsed page. ``elements`` is in document order, starting with a synthetic root.

    An element's digest hashes the tags and text of its subtree, seeded by the host. Attributes are
    excluded because templates vary them from page to page.
    """

    def __init__(self, html: str, host: str):
        self.runs: list[str] = []
        self.seed = xxh3_64_intdigest(host.encode())
        self._current = root = Element("", "", None, 0)
        self._open: dict[str, int] = {"": 1}
        self.elements = [root]
        tokens = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(tokens[0])
        for slash, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(2, 6))
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_through(root)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _CLOSED_BY_START_OF.get(tag, ())
            while (
                block := self._current.block
            ).tag == "p" or block.tag in tags_to_close:
                self._close_through(block)
            self.runs.append(BLOCK_BREAK)
        elif tag == self._current.tag == "a":
            self._close()
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        self._current = Element(tag, attributes, self._current, len(self.runs))
        self.elements.append(self._current)
        self._open[tag] = self._open.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        while self._open.get(tag):
            # A formatting end tag inside a block does not close that block.
            if tag in _FORMATTING_TAGS and self._current.block is self._current:
                break
            if self._close().tag == tag:
                break
        if tag in _BLOCK_TAGS:
            self.runs.append(BLOCK_BREAK)

    def _add_text(self, markup: str) -> None:
        text = (
            unescape(_HUGE_REFERENCE.sub("\ufffd", markup)) if "&" in markup else markup
        )
        self.runs.append(text)
        if stripped := text.strip():
            self._current.parts.append(stripped)
            self._current.chars += len(stripped)
            self._current.block.own_chars += len(stripped)

    def _close_through(self, element: Element) -> None:
        while self._close() is not element:
            pass

    def _close(self) -> Element:
        element = self._current
        self._current = parent = element.parent
        self._open[element.tag] -= 1
        element.end = len(self.runs)
        element.digest = (
            xxh3_64_intdigest("\0".join(element.parts).encode(), self.seed) >> 1
        )
        if element.tag == "a":
            element.link_chars = element.chars
        if parent:
            parent.parts.append(str(element.digest))
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.has_main |= element.has_main
            parent.has_article |= element.has_article
            parent.has_heading |= element.has_heading
            parent.has_title |= element.has_title
            parent.has_paragraph |= element.has_paragraph
        return element
