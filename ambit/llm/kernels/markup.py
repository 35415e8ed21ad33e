"""Parse HTML into text blocks and label block ranges with roles inferred from the markup."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Inline elements do not end a text block; void elements have no content.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Maps a tag name or ARIA role to a content role.
TAG_ROLES = {
    **dict.fromkeys(
        "nav aside footer menu dialog button select svg template audio video canvas".split(),
        "furniture",
    ),
    **dict.fromkeys(
        "navigation banner contentinfo complementary search alert alertdialog".split(),
        "furniture",
    ),
    **dict.fromkeys("div section td center".split(), "container"),
    "form": "suspect",
    "header": "header",
    "article": "article",
    "main": "main",
    "h1": "title",
}
# Class or id keywords that suggest boilerplate.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "crumbs discussion foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply responses share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Class or id keywords that suggest main content.
CONTENT_WORDS = set("article content entry main post story".split())

# Classes and ids on these tags describe the page or a topic rather than the element itself.
_NON_BOILERPLATE_TAGS = set("html body h1 h2 h3 h4 h5 h6".split())
_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !-- .*? (?:-->|\Z)
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integers with thousands of digits, and eight digits already exceed the maximum code point.
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Page(NamedTuple):
    """A parsed page: text `blocks` in order, link character counts per block (`linked`), and block ranges by role."""

    blocks: list[str]
    linked: list[int]
    regions: dict[str, list[range]]


def _role(name: str, attribute_text: str) -> str | None:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    style = attributes.get("style", "").replace(" ", "").lower()
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return "suspect"
    role = TAG_ROLES.get(attributes.get("role", "").lower()) or TAG_ROLES.get(name)
    if role in ("furniture", "main") or name in _NON_BOILERPLATE_TAGS:
        return role
    identifiers = " ".join(
        attributes.get(key, "") for key in ("class", "id", "itemprop")
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z0-9]+|[A-Z]+", identifiers)}
    if words & BOILERPLATE_WORDS:
        return "suspect"
    if "header" in words:
        return "header"
    return "content" if role == "container" and words & CONTENT_WORDS else role


class PageParser:
    """Lenient HTML parser that, like a browser, tolerates missing or unmatched end tags and markup in scripts."""

    def __init__(self):
        self._role = lru_cache(maxsize=4096)(_role)

    def parse(self, html: str) -> Page:
        self._page = Page(
            [], [], {role: [] for role in (*TAG_ROLES.values(), "content")}
        )
        self._open, self._n_open, self._pieces, self._n_linked = [], Counter(), [], 0
        parts, after_break = (
            _MARKUP_PATTERN.split(_LONG_CHARREF_PATTERN.sub(r"&#\1", html)),
            False,
        )
        self._add(parts[0].removeprefix("\ufeff"))
        for closing, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            name = name and name.lower()
            if name == "br" and after_break:
                self._end_block()
            elif name == "br":
                self._add(" ")
            elif closing:
                self._end(name)
            elif name:
                self._start(name, attributes)
            after_break = name == "br" and not text.strip()
            if text:
                self._add(text)
        while self._open:
            self._end(self._open[-1][0])
        self._end_block()
        return self._page

    def _add(self, text: str) -> None:
        self._pieces.append(text := unescape(text))
        if self._n_open["a"]:
            self._n_linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                self._page.blocks.append(block)
                self._page.linked.append(min(self._n_linked, len(block)))
            self._pieces, self._n_linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name not in INLINE_TAGS:
            self._end("p")
            while self._open and self._open[-1][0] in IMPLIED_END_TAGS.get(name, ()):
                self._end(self._open[-1][0])
        if name not in VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._open.append(
                (
                    name,
                    self._role(name, attributes),
                    len(self._page.blocks),
                    len(self._pieces),
                )
            )
            self._n_open[name] += 1

    def _end(self, name: str) -> None:
        """Close the innermost open `name` element, if any, along with its unclosed descendants."""
        if name not in INLINE_TAGS:
            self._end_block()
        target_depth = self._n_open[name] - 1
        while self._n_open[name] > target_depth >= 0:
            closed_tag, role, first_block, first_piece = self._open.pop()
            self._n_open[closed_tag] -= 1
            if role and first_block < len(self._page.blocks):
                self._page.regions[role].append(
                    range(first_block, len(self._page.blocks))
                )
            elif role in ("furniture", "suspect") and not (
                self._n_open["pre"] or self._n_open["code"]
            ):
                del self._pieces[first_piece:]
