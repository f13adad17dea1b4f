"""Parse HTML into lines of text, one per block, using the standard library's event-based parser.

No DOM tree is built; each block element only records the range of lines it spans. Malformed markup is
tolerated: unmatched end tags are ignored and missing ones are inferred.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that may contain a whole article.
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
# Elements that hold the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
# Elements whose start and end tags cause a line break.
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure".split()
    )
    | frozenset("hgroup legend li ol p pre summary table th tr ul".split())
)
# Elements whose content is excluded from the page text.
IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Class, id or role tokens that unambiguously mark an ad or other boilerplate.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """breadcrumb breadcrumbs byline comment commentlist comments complementary contentinfo disqus footer masthead
    menubar nav navbar navigation pager pagination sidebar toolbar topbar""".split()
)
# Tokens that often mark boilerplate but can also describe an article's topic.
LOW_TRUST_WORDS = frozenset(
    """alert aside banner consent cookie cookies dialog discussion gdpr menu modal newsletter notice popup promo
    promotion related replies reply respond share sharing side signup social sponsor subscribe widget widgets""".split()
)
# A line's text-to-tag ratio is multiplied by this for each low-trust token on its enclosing elements.
LOW_TRUST_WEIGHT = 0.2

_WRAPPER_TAGS = ("html", "body", "main")
# Classes such as "tag-cookies" or "has-sidebar" do not describe the element's own role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(category|has|no|tag|topic|with|without)[-_]\S+"
)
_WORD_BREAK = re.compile(r"(?<=[a-z])(?=[A-Z])|[-_]|\d+\b")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A numeric character reference this long is invalid, and one with thousands of digits would crash the parser.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block element, or one whose text is suppressed, spanning lines ``first`` to ``stop`` (exclusive).

    ``trust`` is below 1 if the element or an ancestor has a low-trust class, id or role token.
    """

    tag: str
    classes: str
    parent: Element | None
    first: int
    stop: int = 0
    is_furniture: bool = False
    is_muted: bool = False
    trust: float = 1.0


@dataclass
class Line:
    """A block's text, its non-link character count, and the number of tags since the previous line."""

    text: str
    n_plain_chars: int
    n_tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its lines and elements, with each parent listed before its children."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("�", html))
    parser.close()
    return parser.lines, parser.elements


def _names(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenize an element's class, role and id. Section and heading ids are skipped, as they are topic anchors."""
    attr_names = (
        ("class", "role")
        if tag == "section" or tag in HEADING_TAGS
        else ("class", "role", "id")
    )
    attr_text = " ".join(attributes[name] for name in attr_names if name in attributes)
    return (
        set(_WORD_BREAK.sub(" ", _DESCRIPTIVE_CLASS.sub("", attr_text)).lower().split())
        if attr_text
        else set()
    )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("html", "", None, 0)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._link_holder: Element | None = None
        self._pieces: list[str] = []
        self._n_link_chars = self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in BLOCK_TAGS or tag in ("br", "hr")) and not self._current.is_muted:
            self._end_line()
        self._n_tags += 1
        if tag in VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_muted = (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        )
        if tag not in BLOCK_TAGS:
            is_muted |= not ADVERT_WORDS.isdisjoint(_names(tag, attributes))
        else:
            while (
                self._current.tag == "p"
                or self._current.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close_current()
        if tag in BLOCK_TAGS or is_muted or self._open[tag]:
            self._open_element(tag, attributes, is_muted)
        elif tag == "a" and "href" in attributes:
            self._link_holder = self._current

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        if tag in BLOCK_TAGS and not self._current.is_muted:
            self._end_line()
        if self._open[tag]:
            while self._close_current().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.is_muted:
            self._pieces.append(data)
            self._n_link_chars += (
                len(" ".join(data.split())) if self._link_holder else 0
            )

    def parse_html_declaration(self, start: int) -> int:
        """Skip ``<![...>`` as browsers do; the base parser fails on unknown marked sections."""
        if self.rawdata.startswith("<![", start):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)

    def close(self) -> None:
        # Discard a tag or comment truncated by the end of the page so it is not emitted as text.
        if re.match("<[!/?A-Za-z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        while self._current.parent:
            self._close_current()
        self._current.stop = len(self.lines)

    def _open_element(
        self, tag: str, attributes: dict[str, str], is_muted: bool
    ) -> None:
        tokens = _names(tag, attributes)
        # A header inside <article> or <main> holds the headline and is not the site header.
        is_site_header = (tag == "header" or "header" in tokens) and not (
            self._open["article"] or self._open["main"]
        )
        is_boilerplate = (
            is_site_header
            or (tag in BOILERPLATE_TAGS and tag != "header")
            or not BOILERPLATE_WORDS.isdisjoint(tokens)
        )
        element = Element(
            tag, attributes.get("class", ""), self._current, len(self.lines)
        )
        element.is_furniture = is_boilerplate and tag not in _WRAPPER_TAGS
        element.is_muted = (
            is_muted and tag not in ("html", "body")
        ) or self._current.is_muted
        element.trust = self._current.trust * LOW_TRUST_WEIGHT ** (
            0 if tag in _WRAPPER_TAGS else len(tokens & LOW_TRUST_WORDS)
        )
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _close_current(self) -> Element:
        element = self._current
        if element.tag in BLOCK_TAGS and not element.is_muted:
            self._end_line()
        if element is self._link_holder:
            self._link_holder = None
        element.stop = len(self.lines)
        self._open[element.tag] -= 1
        self._current = element.parent
        return element

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.lines.append(
                Line(text, len(text) - self._n_link_chars, self._n_tags, self._current)
            )
            self._n_tags = 0
        self._pieces, self._n_link_chars = [], 0
