"""Generate labelled training blocks from unlabelled pages.

Pages that wrap their article in <article> or <main> provide weak labels. To generalise to sites without that markup,
the sampled words are also used to build synthetic layouts with known labels. Layouts use semantic tags, semantic
class names or neither, so the model must also learn from structural features and context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from html import escape
from random import Random

from ratehouse.llm.html_blocks import Block, Element, leaf_blocks

Example = tuple[list[Block], list[bool]]

# Boilerplate section type -> (typical tag, common class names, common phrases).
_BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager",
        "Home|About us|Contact|Next",
    ),
    "header": (
        "header",
        "header masthead topbar logo banner",
        "Skip to content|Sign in|Welcome to our site",
    ),
    "footer": (
        "footer",
        "footer foot contentinfo copyright legal colophon",
        "©|All rights reserved.|Privacy policy",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget complementary related recommended trending popular teaser rail",
        "Related articles|Most read|You may also like|Read more",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice gdpr modal popup overlay alert disclaimer paywall",
        "We use cookies to improve your experience.|This site uses cookies.|Accept all|Please enable JavaScript.",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement sponsor sponsored promo",
        "Advertisement|Sponsored|Buy now",
    ),
    "form": (
        "form",
        "form newsletter subscribe signup login search",
        "Subscribe to our newsletter|Your email|Sign up",
    ),
    "sharing": (
        "footer",
        "share sharing social tags toolbar",
        "Share this|Follow us|Print|Tags:",
    ),
    "comments": (
        "section",
        "comments comment discussion replies reply responses feedback",
        "Comments|Leave a reply|Reply|says:|wrote:",
    ),
}
# CSS class names for articles, layout containers and generic elements.
_ARTICLE_NAMES = "article content main post entry story text prose article-body post-content entry-content".split()
_CONTAINER_NAMES = "page wrapper container layout row col grid site content main has-sidebar with-comments".split()
_NEUTRAL_NAMES = "box block inner item list area section body text content title wrap top left right post".split()

_BOILERPLATE_CUES = frozenset(
    cue
    for tag, names, _ in _BOILERPLATE_SECTIONS.values()
    for cue in (tag, *(f".{name}" for name in names.split()))
) - {"section"}
_TITLE_CUES = {"header", ".header"}
_BOILERPLATE_PHRASES = [
    phrase
    for _, _, phrases in _BOILERPLATE_SECTIONS.values()
    for phrase in phrases.split("|")
]
# Sentinel appended to each synthetic article block. It is stripped before the block reaches the model.
_ARTICLE_MARKER = "\ue000"


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Flag the blocks inside the longest <article> (falling back to <main>), excluding boilerplate."""
    ancestor_paths = [list(_iter_self_and_ancestors(block.element)) for block in blocks]
    candidates = [
        element
        for path in ancestor_paths
        for element in path
        if element.tag in ("article", "main")
    ]
    candidates = [
        element for element in candidates if _BOILERPLATE_CUES.isdisjoint(element.cues)
    ]
    article = max(
        candidates,
        key=lambda element: (element.tag == "article", element.prose),
        default=None,
    )
    return [
        article in path
        and block.link_share < 0.9
        and _BOILERPLATE_CUES.intersection(block.element.cues)
        <= (_TITLE_CUES if block.element.tag == "h1" else set())
        for block, path in zip(blocks, ancestor_paths)
    ]


class _SyntheticLayout:
    """Random page generator. Article and boilerplate share a vocabulary so the filler text cannot leak labels."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._telling_tags, self._telling_names = (
            rng.choice(probs) for probs in ((0, 0.6, 1), (0, 0.7, 1, 1))
        )
        self._paragraph = rng.choice(("p",) * 6 + ("div",))
        self._wrappers = rng.choice((0,) * 14 + (1, 2))

    def _chance(self, prob: float) -> bool:
        return self._random.random() < prob

    def _some(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int, period_prob: float = 0.2) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        text = " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )
        return f"{text.rstrip('.,')}." if self._chance(period_prob) else text

    def _box(
        self,
        inner: str,
        tag: str = "div",
        names: Sequence[str] = _NEUTRAL_NAMES,
        telling: bool = False,
    ) -> str:
        choice = self._random.choice
        output_tag = (
            tag
            if self._chance(self._telling_tags)
            else choice(("div",) * 5 + ("section",))
        )
        if (
            self._chance(self._telling_names)
            or telling
            and (output_tag != tag or tag == "section")
        ):
            class_name = choice(
                (
                    choice(names),
                    choice(names),
                    f"{choice(names)}-{choice(_NEUTRAL_NAMES)}",
                )
            )
        else:
            class_name = choice(
                ("", "".join(self._random.choices("bcdfghjklmnpqrstvwxz", k=5)))
            )
        return f'<{output_tag} class="{class_name}">{inner}</{output_tag}>'

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{escape(self._text(1, max_words))}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        if self._chance(0.3):
            return self._random.choice((" ", " | ", " · ")).join(links)
        list_tag, item_tag = self._random.choice(
            (("ul", "li"), ("ul", "li"), ("div", "div"), ("div", "p"))
        )
        return f"<{list_tag}>{''.join(f'<{item_tag}>{link}</{item_tag}>' for link in links)}</{list_tag}>"

    def _surrounding(self, section_type: str, telling: bool = False) -> str:
        tag, names, phrases = _BOILERPLATE_SECTIONS[section_type]
        names, choice = names.split(), self._random.choice

        def phrase() -> str:
            return (
                choice(phrases.split("|"))
                if self._chance(0.5)
                else escape(self._text(1, 4))
            )

        def paragraph(max_words: int = 40) -> str:
            text = f"{phrase() if self._chance(0.5) else ''} {escape(self._text(4, max_words, 0.8))}"
            text += f" <a>{phrase()}</a>" if self._chance(0.2) else ""
            return "<{0}>{1}</{0}>".format(choice(("p", "p", "div")), text)

        def heading(
            prob: float, tags: Sequence[str] = ("h2", "h3", "h4", "div")
        ) -> str:
            return (
                "<{0}>{1}</{0}>".format(choice(tags), phrase())
                if self._chance(prob)
                else ""
            )

        byline_prob = choice((0, 1))
        item_tag = choice(("div", "div", "article", "li", "blockquote"))
        match section_type:
            case "menu" | "sharing":
                inner = heading(0.2) + self._links(3)
            case "header":
                inner = heading(0.8, ("h1", "h2", "div", "a")) + self._some(
                    lambda: paragraph(15), 0, 1
                )
                inner += self._some(lambda: self._links(2), 0, 1)
            case "sidebar":
                teasers = self._some(
                    lambda: f"<{item_tag}><h3><a>{phrase()}</a></h3>{paragraph()}</{item_tag}>",
                    1,
                    3,
                )
                variants = (
                    self._links(10),
                    paragraph(90),
                    paragraph() + paragraph(90),
                    teasers,
                )
                inner = self._some(lambda: heading(0.6) + choice(variants), 1, 2)
            case "comments" if self._chance(0.3):
                inner = heading(0.4) + self._some(lambda: paragraph(150), 1, 4)
            case "comments":
                inner = self._some(
                    lambda: self._box(
                        heading(byline_prob, ("b", "h4", "p")) + paragraph(120),
                        item_tag,
                        names,
                    ),
                    1,
                    6,
                )
                inner = heading(0.6) + inner
            case "form":
                inner = (
                    heading(0.4)
                    + self._some(paragraph, 0, 1)
                    + heading(0.7, ("label",))
                    + heading(0.8, ("button",))
                )
            case _ if self._chance(0.4):
                inner = f"{phrase()} {escape(self._text(3, 40, 0.8))}"
            case _:
                inner = (
                    heading(0.2)
                    + self._some(paragraph, 1, 2)
                    + choice(("", "", self._links(3), heading(1, ("button",))))
                )
        return self._box(inner, tag, names, telling)

    def _article_block(
        self, tag: str, min_words: int, max_words: int, period_prob: float
    ) -> str:
        words = escape(self._text(min_words, max_words, period_prob)).split(" ")
        if len(words) > 5 and self._chance(0.3):
            link_start = self._random.randrange(len(words) - 2)
            link_end = link_start + self._random.randint(1, min(len(words) // 2, 8))
            words[link_start:link_end] = [
                f"<a>{' '.join(words[link_start:link_end])}</a>"
            ]
        num_wrappers = self._wrappers if tag == "p" else 0
        return f"{'<div>' * num_wrappers}<{tag}>{' '.join(words)}{_ARTICLE_MARKER}</{tag}>{'</div>' * num_wrappers}"

    def _passage(self) -> str:
        choice = self._random.choice
        block = self._article_block
        match choice(
            (
                "heading",
                "heading",
                "list",
                "quote",
                "table",
                *["short", "inset"] * 2,
                *["paragraph"] * 11,
            )
        ):
            case "heading":
                return block(choice(("h2", "h2", "h3", "h4")), 1, 10, 0.2) + block(
                    self._paragraph, 8, 150, 0.9
                )
            case "list":
                return "<{0}>{1}</{0}>".format(
                    choice(("ul", "ol")),
                    self._some(lambda: block("li", 1, 30, 0.5), 2, 4),
                )
            case "quote":
                inner = choice(
                    ("<blockquote>{}</blockquote>", "<figure>{}</figure>")
                ).format(block("p", 4, 60, 0.8))
                return choice(
                    (
                        inner,
                        block(
                            choice(("blockquote", "pre", "figcaption", "dd")),
                            4,
                            60,
                            0.6,
                        ),
                    )
                )
            case "table":
                cell_tag = choice(("td", "th"))
                rows = self._some(
                    lambda: f"<tr>{block(cell_tag, 1, 5, 0.1)}{block('td', 1, 12, 0.3)}</tr>",
                    1,
                    3,
                )
                return choice(
                    ("<table>{}</table>", "<table><tbody>{}</tbody></table>")
                ).format(rows)
            case "short" if self._chance(0.4):
                return f"<{self._paragraph}>{choice(_BOILERPLATE_PHRASES)}{_ARTICLE_MARKER}</{self._paragraph}>"
            case "short":
                return block(self._paragraph, 1, 8, 0.7)
            case "inset":
                return self._surrounding(
                    choice(
                        ("advert", "advert", "sidebar", "form", "sharing", "notice")
                    ),
                    True,
                )
        return block(self._paragraph, 10, 200, 0.9)

    def _article(self) -> str:
        title = (
            self._article_block("h1" if self._chance(0.75) else "h2", 1, 14, 0.3)
            if self._chance(0.9)
            else ""
        )
        title = (
            self._box(title, "header", ("entry-header", "title"))
            if self._chance(0.2)
            else title
        )
        parts = [
            self._article_block(self._paragraph, 12, 200, 0.9)
            + self._some(self._passage, 0, 5)
            for _ in range(self._random.randint(1, 3))
        ]
        body = (
            "".join(self._box(part, "section") for part in parts)
            if self._chance(0.25)
            else "".join(parts)
        )
        body = self._box(body, names=_ARTICLE_NAMES) if self._chance(0.3) else body
        footer = self._around(
            0.2, "sharing", "form", "footer", "comments", telling=True
        )
        return self._box(
            title + body + footer,
            self._random.choice(("article", "article", "main")),
            _ARTICLE_NAMES,
        )

    def _around(self, prob: float, *section_types: str, telling: bool = False) -> str:
        return "".join(
            self._surrounding(section_type, telling)
            for section_type in section_types
            if self._chance(prob)
        )

    def html(self) -> str:
        middle = (
            self._around(0.15, "menu", "advert")
            + self._article()
            + self._around(0.15, "sharing", "advert")
        )
        middle += self._around(0.45, "comments") + self._around(0.15, "form")
        middle = (
            self._box(middle, "main", _CONTAINER_NAMES) if self._chance(0.4) else middle
        )
        columns = (self._around(0.25, "sidebar"), middle, self._around(0.4, "sidebar"))
        top = (
            self._around(0.25, "notice")
            + self._around(0.6, "header", "menu")
            + self._around(0.25, "advert")
        )
        bottom = (
            self._around(0.1, "advert", "form")
            + self._around(0.8, "footer")
            + self._around(0.15, "notice")
        )
        middle = (
            self._box("".join(columns), names=_CONTAINER_NAMES)
            if self._chance(0.4)
            else "".join(columns)
        )
        page = top + middle + bottom
        if self._chance(0.12):
            top, bottom = (
                escape(self._text(2, 20)) if self._chance(0.5) else part
                for part in (top, bottom)
            )
            rows = (
                "".join(f"<td>{cell}</td>" for cell in cells)
                for cells in ([top], columns, [bottom])
            )
            page = f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        if self._chance(0.3):
            page = self._box(
                page, self._random.choice(("div",) * 5 + ("form",)), _CONTAINER_NAMES
            )
        return f"<html><body>{page}</body></html>" if self._chance(0.9) else page

    def bare_html(self) -> str:
        """Generate a page with article content only and no boilerplate."""
        page = self._article_block("h1", 1, 10, 0.3) if self._chance(0.4) else ""
        page += self._some(
            lambda: self._article_block(self._paragraph, 1, 80, 0.7), 1, 3
        )
        if self._chance(0.25):
            page = self._article_block("span", 1, 80, 0.7)
        return self._random.choice(
            ("{}", "<html><body>{}</body></html>", "<article>{}</article>")
        ).format(page)


def generate_random_layouts(words: Sequence[str], num_pages: int) -> Iterator[Example]:
    """Yield blocks and labels for `num_pages` synthetic pages built from spans of `words`. Output is deterministic."""
    rng, words = Random(0), [word for word in words if _ARTICLE_MARKER not in word] or [
        "text"
    ]
    for page_idx in range(num_pages):
        layout = _SyntheticLayout(words, rng)
        blocks = leaf_blocks(layout.html() if page_idx % 12 else layout.bare_html())
        clean_blocks = [
            replace(block, text=block.text.removesuffix(_ARTICLE_MARKER))
            for block in blocks
        ]
        yield clean_blocks, [block.text.endswith(_ARTICLE_MARKER) for block in blocks]
