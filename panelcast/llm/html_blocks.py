"""Parse HTML into a sequence of visible text blocks, each with its tag path."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories, following the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset("iframe noscript script style svg template title".split())
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 256

_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block(NamedTuple):
    """A text block. ``path`` holds its ancestor tags and dot-prefixed class, id and role tokens."""

    text: str
    tag: str
    path: frozenset[str]
    depth: int
    link_chars: int
    steps_up: int


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with character references decoded and whitespace collapsed.

    Malformed markup is tolerated. A single ``<br>`` becomes a space, and two in a row end a block.
    """
    parser = _BlockParser()
    # Unlike browsers, HTMLParser can fail on marked sections and very long numeric references.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> tuple[str, ...]:
    return tuple(f".{word.lower()}" for word in _NAME_TOKEN_PATTERN.findall(name))


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._tags = ["body"]
        self._paths = [frozenset[str]()]
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._least_depth = 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE_TAGS or tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self._in_link |= tag == "a"
        elif tag == "br" and not self._after_break:
            self._texts.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self.end_block()
        else:
            if tag not in _INVISIBLE_TAGS and self._is_visible():
                self.end_block()
                while self._tags[-1] == "p" or self._tags[
                    -1
                ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                    self._leave()
            self._enter(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in self._tags and tag not in _DOCUMENT_TAGS:
            if self._is_visible():
                self.end_block()
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._is_visible():
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            depth = len(self._tags)
            steps_up = self.blocks[-1].depth - self._least_depth if self.blocks else 0
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(
                    text, self._tags[-1], self._paths[-1], depth, link_chars, steps_up
                )
            )
            self._least_depth = depth
        self._texts, self._link_chars = [], 0

    def _is_visible(self) -> bool:
        return _INVISIBLE_TAGS.isdisjoint(self._paths[-1])

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if len(self._tags) >= _MAX_DEPTH:
            self._leave()
        attr_values = (
            value for name, value in attrs if value and name in ("class", "id", "role")
        )
        self._paths.append(
            self._paths[-1].union([tag], *map(_tokenize_name, attr_values))
        )
        self._tags.append(tag)

    def _leave(self) -> str:
        self._paths.pop()
        self._least_depth = min(self._least_depth, len(self._paths))
        return self._tags.pop()
