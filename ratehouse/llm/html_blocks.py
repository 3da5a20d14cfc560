"""Parse an HTML page into leaf blocks: the runs of text and inline markup between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Inline elements, void elements, and elements whose content is not rendered as text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MAX_CUES = 64
_MIN_CONTAINER_PROSE = 200


@dataclass(eq=False)
class Element:
    """A block-level element. `cues` are the tags and `.name` tokens on its path; `prose` is its non-link text length."""

    tag: str
    parent: "Element | None"
    depth: int
    cues: tuple[str, ...]
    prose: int = 0
    has_title: bool = False


@dataclass
class Block:
    """A leaf text block. `shared_depth` is the depth of its lowest common ancestor with the previous block."""

    text: str
    element: Element
    link_share: float
    shared_depth: int


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("", None, 0, ())
        self._open = Counter()
        self._elements = []
        self._parts = []
        self._linked = 0
        self._link_depth = None
        self._shared_depth = 0
        self._unseen, self._unseen_open = None, Counter()

    def handle_starttag(self, tag, attrs):
        if self._unseen:
            self._unseen_open[tag] += 1
            return
        attributes = dict(attrs)
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
        )
        if tag in _IGNORED_TAGS or is_hidden and tag not in _VOID_TAGS:
            self._unseen, self._unseen_open = tag, Counter([tag])
        elif tag == "a":
            self._link_depth = self._current.depth
        elif tag == "br":
            self._parts.append(" ")
        elif tag not in _INLINE_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            if tag not in _VOID_TAGS:
                self._enter(tag, {} if tag in ("html", "body") else attributes)

    def handle_endtag(self, tag):
        if self._unseen:
            # An ancestor's end tag also closes a hidden element that was left open.
            closes_ancestor = not self._unseen_open[tag] and self._open[tag]
            self._unseen_open[tag] = max(self._unseen_open[tag] - 1, 0)
            if closes_ancestor or not self._unseen_open[self._unseen]:
                self._unseen = None
            if not closes_ancestor:
                return
        if tag == "a":
            self._link_depth = None
        elif tag not in _INLINE_TAGS:
            self._end_block()
            while self._open[tag] and self._leave() != tag:
                pass

    def handle_data(self, data):
        if not self._unseen:
            self._parts.append(data)
            if self._link_depth is not None:
                self._linked += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Treat `<![` as the start of a comment, as browsers do; the base class would reject most marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self._current.parent:
            self._leave()
        for element in self._elements:
            # An element with the title and much of the text is an article container, even a <form> or "with-sidebar".
            if element.has_title and element.prose >= max(
                self._current.prose / 4, _MIN_CONTAINER_PROSE
            ):
                element.cues = (
                    element.tag if element.tag in ("article", "main") else "frame",
                )
            element.cues = tuple(dict.fromkeys(element.cues + element.parent.cues))[
                :_MAX_CUES
            ]

    def _enter(self, tag: str, attributes: dict) -> None:
        names = (
            " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
            if attributes
            else ""
        )
        cues = (
            tag,
            *(f".{part.lower()}" for part in _NAME_PART_PATTERN.findall(names)),
        )
        self._current = Element(
            tag, self._current, self._current.depth + 1, cues, has_title=tag == "h1"
        )
        self._elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        closed_element, self._current = self._current, self._current.parent
        self._current.prose += closed_element.prose
        self._current.has_title |= closed_element.has_title
        self._open[closed_element.tag] -= 1
        self._shared_depth = min(self._shared_depth, self._current.depth)
        if self._link_depth == closed_element.depth:
            self._link_depth = None
        return closed_element.tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_chars = min(self._linked, len(text))
            self.blocks.append(
                Block(text, self._current, link_chars / len(text), self._shared_depth)
            )
            self._current.prose += len(text) - link_chars
            self._shared_depth = self._current.depth
        self._parts, self._linked = [], 0


def leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in page order, decoding character references and collapsing whitespace and <br> to a space.

    Malformed markup is accepted: unclosed elements end with the page, and a truncated tag or comment is dropped.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("�", html))
    parser.close()
    return parser.blocks
