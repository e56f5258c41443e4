"""Segments a web page into text blocks and extracts markup features for each. Accepts arbitrarily malformed HTML."""

import re
import sys
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_SCHEMA = """STRUCT<
    text: STRING, link_density: DOUBLE, heading: INT, container: INT, region: INT,
    furniture: BOOLEAN, in_story: BOOLEAN, leads_body: BOOLEAN
>"""
MAIN, ARTICLE = 1, 2
PARAGRAPH_CHARS = 70

# HTML tags grouped by their role in text segmentation.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center details div fieldset figure html main section td th".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | set(_HEADING_LEVELS)
    | set(
        "address blockquote caption dd dl dt figcaption hr legend li ol p pre summary table tr ul".split()
    )
)

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = set("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar widget
""".split())
# Headings that commonly start a boilerplate section, in English, French, German and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?:reader )?comments|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement"
    r"|commentaires|publicité|kommentare|anzeige|comentarios|publicidad)[\d\W]*",
    re.IGNORECASE,
)
_ALLOWED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|(?:article|entry|post|story)[-_]+header)"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and the state its children inherit. Once closed, ``span`` covers the indices of its subtree."""

    tag: str = ""
    parent: "_Element | None" = None
    unseen: bool = False
    heading: int = 0
    container: int = 0
    region: int = 0
    furniture: "_Element | None" = None
    span: range = range(0, sys.maxsize)
    # While the element is open, the page's running totals at its start tag. Once closed, the totals within it.
    n_chars: int = 0
    n_landmarks: int = 0


class _Block(NamedTuple):
    text: str
    link_density: float
    owner: _Element


def page_blocks(html: str | None) -> list[tuple]:
    """Return the page's non-empty text blocks in document order, as tuples matching ``BLOCK_SCHEMA``."""
    return _Segmenter().segment(html or "")


class _Segmenter(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack, self.n_open = [_Element()], Counter()
        self.blocks = []
        self.parts = []
        self.n_linked = 0
        self.after_break = False
        self.n_chars = self.n_landmarks = self.n_elements = self.block_start = 0
        self.title = ""

    def segment(self, html: str) -> list[tuple]:
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        # close() flushes unparsed input as text, so skip it if the remainder is truncated markup.
        if not self.rawdata.startswith(("</", "<!", "<?")):
            self.close()
        self._end_block()
        while len(self.stack) > 1:
            self._close(self.stack[-1].tag)
        article_span, body_headline = self._story(
            [block for block in self.blocks if not self._in_furniture(block.owner)]
        )
        return [
            (
                text,
                link_density,
                element.heading,
                element.container,
                element.region,
                self._in_furniture(element),
                element.span.start in article_span,
                element is body_headline,
            )
            for text, link_density, element in self.blocks
        ]

    def _in_furniture(self, element: _Element) -> bool:
        """Return whether the element is part of a boilerplate section.

        An element containing a landmark (such as the headline) and most of the page's text is treated as a layout
        wrapper rather than boilerplate, regardless of its name.
        """
        section = element.furniture
        return section is not None and not (
            section.n_landmarks and 2 * section.n_chars > self.n_chars
        )

    def _story(self, blocks: list[_Block]) -> tuple[range, _Element | None]:
        """Return the span of the lowest common ancestor of headline and body, and the headline if it is in the body.

        The body is the container with the most non-link text after the headline. The headline's own container needs
        only a third as much if it has at least two paragraphs, so that a long comment thread does not outweigh it.
        """
        headline_index = self._headline(blocks)
        if headline_index is None:
            return self.stack[0].span, None
        headline = blocks[headline_index].owner
        lengths = _non_link_text_lengths(blocks[headline_index:])
        body = _find_largest_container(lengths)
        sibling_lengths = lengths[headline.container]
        if sum(length >= PARAGRAPH_CHARS for length in sibling_lengths) > 1 and 3 * sum(
            sibling_lengths
        ) >= sum(lengths[body]):
            body = headline.container
        ancestor = headline
        while body not in ancestor.span:
            ancestor = ancestor.parent
        return ancestor.span, (
            headline
            if body == headline.container and sum(sibling_lengths) >= 1
            else None
        )

    def _headline(self, blocks: list[_Block]) -> int | None:
        """Return the index of the headline block, or None if there is no candidate.

        Candidates are h1 headings and headings that match at least half of the page title. Prefer a title match,
        then a heading that is not a link (site logos usually are), then one in the container with the most
        non-link text.
        """
        title = " ".join(self.title.split())
        largest_container = _find_largest_container(_non_link_text_lengths(blocks))

        def matches_title(block: _Block) -> bool:
            return 2 * len(block.text) >= len(title) and block.text in title

        def score_candidate(index: int) -> tuple[bool, bool, bool]:
            block = blocks[index]
            return (
                matches_title(block),
                block.link_density < 0.5,
                block.owner.container == largest_container,
            )

        headings = (
            (index, block) for index, block in enumerate(blocks) if block.owner.heading
        )
        candidates = [
            index
            for index, block in headings
            if block.owner.heading == 1 or matches_title(block)
        ]
        return max(candidates, key=score_candidate, default=None)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self.after_break):
            self._end_block()
        if tag in _VOID_TAGS:
            if tag == "br":
                self.parts.append(" ")
                self.after_break = True
            return
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a" or (
            tag == self.stack[-1].tag and tag in ("dd", "dt", "li", "td", "th")
        ):
            self._close(tag)
        self.stack.append(
            self._element(tag, {name: value or "" for name, value in attrs})
        )
        self.n_open[tag] += 1

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self.stack[-1]
        role = attributes.get("role", "")
        boilerplate_hints = {tag} & _BOILERPLATE_TAGS
        if attributes and tag not in ("html", "body"):
            attr_text = f"{attributes.get('class', '')} {role} {'' if tag in _HEADING_LEVELS else attributes.get('id', '')}"
            boilerplate_hints |= {
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _ALLOWED_NAME_PATTERN.sub("", attr_text)
                )
            } & _BOILERPLATE_NAMES
        if parent.region:
            boilerplate_hints.discard("header")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        region = ARTICLE if is_article else MAIN if "main" in (tag, role) else 0

        self.n_elements += 1
        element = _Element(
            tag,
            parent,
            parent.unseen
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or (bool(boilerplate_hints) and tag in ("a", "ins", "small", "span")),
            _HEADING_LEVELS.get(tag, 0 if tag in _BLOCK_TAGS else parent.heading),
            self.n_elements if tag in _CONTAINER_TAGS else parent.container,
            max(region, parent.region),
            parent.furniture,
            range(self.n_elements, sys.maxsize),
            self.n_chars,
            self.n_landmarks,
        )
        if boilerplate_hints:
            element.furniture = element
        self.n_landmarks += (
            tag == "h1"
            or region == MAIN
            or (is_article and not boilerplate_hints and not self.n_landmarks)
        )
        return element

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        n_open_before = self.n_open[tag]
        while n_open_before and self.n_open[tag] == n_open_before:
            element = self.stack.pop()
            self.n_open[element.tag] -= 1
            element.span = range(element.span.start, self.n_elements + 1)
            element.n_chars = self.n_chars - element.n_chars
            element.n_landmarks = self.n_landmarks - element.n_landmarks

    def handle_data(self, data: str) -> None:
        if self.stack[-1].unseen:
            if self.stack[-1].tag == "title":
                self.title = self.title or data
            return
        self.parts.append(data)
        if n_chars := len(data.strip()):
            self.owner, self.after_break = self.stack[-1], False
            self.n_chars += n_chars
            self.n_linked += n_chars if self.n_open["a"] else 0

    def parse_starttag(self, start: int) -> int:
        """A tag with an unclosed quote ends at the next ``>``, and one that was cut off at the end of the page."""
        end = super().parse_starttag(start)
        return (
            end if end >= 0 else self.rawdata.find(">", start) + 1 or len(self.rawdata)
        )

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Parse comments as browsers do: ``<!-->`` is empty, and an unclosed comment runs to the end of the input."""
        if self.rawdata.startswith(("<!-->", "<!--->"), start):
            return self.rawdata.index(">", start) + 1
        end = super().parse_comment(start, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(_Block(text, self.n_linked / len(text), self.owner))
            if self.owner.heading > 1 and _BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                self._mark_box(self.owner)
        self.parts, self.n_linked, self.block_start = [], 0, self.n_chars

    def _mark_box(self, heading: _Element) -> None:
        """Mark the heading's container as boilerplate if the heading is its first text."""
        path = [heading]
        while path[-1].span.start != heading.container:
            path.append(path[-1].parent)
        container = path[-1]
        if container.parent and container.n_chars == self.block_start:
            for element in path:
                element.furniture = container


def _non_link_text_lengths(blocks: list[_Block]) -> dict[int, list[float]]:
    """Return the non-link character count of each non-heading block, grouped by container."""
    lengths = defaultdict(list)
    for text, link_density, element in blocks:
        if not element.heading:
            lengths[element.container].append(len(text) * (1 - link_density))
    return lengths


def _find_largest_container(lengths: dict[int, list[float]]) -> int:
    return max(lengths, key=lambda container: sum(lengths[container]), default=0)
