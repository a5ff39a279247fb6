"""HTML stripping that produces one line of text per block element. Runs on executors."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body div main td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption center dd details dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li nav ol p pre section summary table th tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer iframe menu nav noscript script select style svg template textarea title".split()
)
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related replies reply share side sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Qualified names such as has-sidebar or tag-cookies describe the article and do not indicate boilerplate.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Keywords that distinguish an article header, such as entry-header, from the site header.
_ARTICLE_NAMES = frozenset("article entry post story".split())
# Body text threshold for a page wrapper, set above the length of a site name and tagline.
_MIN_WRAPPED_CHARS = 200
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# An unterminated tag or comment at the end of the page must not be treated as text.
_OPEN_MARKUP = re.compile("<[A-Za-z/!?]")
# Python rejects integers with thousands of digits; browsers treat such a reference as an invalid character.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """The text of a block element, empty for removed boilerplate. ``frame`` identifies its layout container."""

    text: str
    link_chars: int
    frame: int
    in_article: bool
    is_headline: bool


def strip_markup(html: str) -> list[Line]:
    """Return the page's lines with character references decoded and whitespace collapsed. Tolerates malformed HTML.

    Some sites wrap the whole page in a form, or in an element with a name such as ``sidebar-right``. If no headline
    or article text remains, the page is parsed again with those wrappers exempt from the boilerplate heuristics.
    """
    html = _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    stripper = _MarkupStripper()
    lines = stripper.strip(html)
    if any(line.text and (line.is_headline or line.in_article) for line in lines):
        return lines
    wrapper_ids = stripper.wrappers()
    return _MarkupStripper(wrapper_ids).strip(html) if wrapper_ids else lines


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors.

    ``is_furniture`` marks definite boilerplate, based on tags and styles. ``seems_furniture`` also covers
    likely boilerplate: forms, headers and elements with a matching class, id or role.
    """

    number: int
    tag: str
    block: str
    frame: int
    in_article: bool
    is_furniture: bool
    seems_furniture: bool


class _MarkupStripper(HTMLParser):
    """Parses one page. Elements get ids in document order; those in ``wrapper_ids`` skip the boilerplate heuristics."""

    def __init__(self, wrapper_ids: Collection[int] = ()):
        super().__init__()
        self._wrappers = wrapper_ids
        self._open = [_Element(0, "", "", 0, False, False, False)]
        self._parents = [0]
        self._running_chars = Counter()
        self._headline_chars = Counter()
        self._open_tags = Counter()
        self._outer_frames = [0]
        self._lines: list[Line] = []
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br" and self._open[-1].block == "p":
                self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].block == tag:
                self.handle_endtag(tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        frame = parent.frame
        if tag in _CONTAINER_TAGS and not parent.in_article:
            frame = len(self._outer_frames)
            self._outer_frames.append(parent.frame)
        element_id = len(self._parents)
        self._parents.append(parent.number)
        is_boilerplate = is_likely_boilerplate = False
        if tag not in ("html", "body", "main"):
            is_boilerplate = parent.is_furniture or _is_boilerplate(tag, attributes)
            # In syntax-highlighted code, a class such as "comment" is a token type, not boilerplate.
            is_code = tag == "span" and (
                self._open_tags["pre"] or self._open_tags["code"]
            )
            is_exempt = is_code or element_id in self._wrappers
            is_likely_boilerplate = (
                is_boilerplate
                or parent.seems_furniture
                or (not is_exempt and _is_likely_boilerplate(tag, attributes, parent))
            )
        if is_likely_boilerplate and not parent.seems_furniture and tag in _BLOCK_TAGS:
            self._lines.append(Line("", 0, parent.frame, parent.in_article, False))
        block_tag = tag if tag in _BLOCK_TAGS else parent.block
        self._open.append(
            _Element(
                element_id,
                tag,
                block_tag,
                frame,
                parent.in_article or tag == "article",
                is_boilerplate,
                is_likely_boilerplate,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_furniture:
            return
        if element.block == "h1":
            self._headline_chars[element.number] += len(data.strip())
        elif not self._open_tags["a"]:
            self._running_chars[element.number] += len(data.strip())
        if not element.seems_furniture:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of ``HTMLParser`` raise on it."""
        return self.parse_bogus_comment(start, report)

    def wrappers(self) -> set[int]:
        """Return the ids of elements that contain a headline and most of the parsed page's body text."""
        body_chars = self._running_chars.copy()
        headline_chars = self._headline_chars.copy()
        for element_id in range(len(self._parents) - 1, 0, -1):
            body_chars[self._parents[element_id]] += body_chars[element_id]
            headline_chars[self._parents[element_id]] += headline_chars[element_id]
        return {
            element_id
            for element_id in +headline_chars
            if body_chars[element_id] > max(body_chars[0] / 2, _MIN_WRAPPED_CHARS)
        }

    def strip(self, html: str) -> list[Line]:
        """Parse the page into lines, assigning each to the innermost frame that contains multiple lines.

        A frame with a single line is treated as a paragraph rather than a layout container.
        """
        self.feed(html)
        if not _OPEN_MARKUP.match(self.rawdata):
            self.close()
        self._end_line()
        line_counts = Counter(line.frame for line in self._lines if line.text)
        for frame in range(len(self._outer_frames) - 1, 0, -1):
            line_counts[self._outer_frames[frame]] += line_counts[frame]
        resolved_frames = [0]
        for frame, parent_frame in enumerate(self._outer_frames[1:], 1):
            resolved_frames.append(
                frame if line_counts[frame] > 1 else resolved_frames[parent_frame]
            )
        return [
            (
                line
                if line.in_article
                else line._replace(frame=resolved_frames[line.frame])
            )
            for line in self._lines
        ]

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            self._lines.append(
                Line(
                    text,
                    self._link_chars,
                    element.frame,
                    element.in_article,
                    element.block == "h1",
                )
            )
        self._parts, self._link_chars = [], 0


def _is_boilerplate(tag: str, attributes: list) -> bool:
    return tag in _BOILERPLATE_TAGS or any(
        attribute == "hidden"
        or (attribute == "style" and "display:none" in (value or "").replace(" ", ""))
        for attribute, value in attributes
    )


def _is_likely_boilerplate(tag: str, attributes: list, parent: _Element) -> bool:
    """Check the tag, class, id and role for boilerplate hints. Article headers are exempt, as they hold the headline."""
    token_sets = [
        {token.lower() for token in _NAME_WORD.findall(name)}
        for attribute, value in attributes
        if attribute in ("class", "id", "role")
        for name in (value or "").split()
    ]
    hints = {tag} & {"form", "header"}
    hints.update(
        *(
            tokens & _BOILERPLATE_NAMES
            for tokens in token_sets
            if not tokens & _QUALIFIERS
        )
    )
    if parent.in_article or any(tokens & _ARTICLE_NAMES for tokens in token_sets):
        hints.discard("header")
    return bool(hints)
