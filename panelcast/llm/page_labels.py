"""Generate training labels for the block classifier from unlabelled pages.

Pages that mark up their article with HTML landmarks provide weak labels. Their texts are then
rendered in synthetic layouts, with and without landmarks or descriptive class names, so that the
classifier learns not to depend on either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from panelcast.llm.html_blocks import Block, parse_blocks

LabelledPage = tuple[list[Block], list[bool]]

# Maps each page section to its landmark tag (div if it has none) and common CSS class names.
_BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination topnav",
    ),
    "header": ("header", "header masthead banner topbar brand logo hdr"),
    "footer": ("footer", "footer foot colophon copyright legal contentinfo ftr"),
    "sidebar": (
        "aside",
        "sidebar side aside rail widget related popular trending complementary",
    ),
    "notice": (
        "div",
        "notice cookie cookies consent gdpr alert popup modal dialog disclaimer",
    ),
    "advert": ("div", "ad ads advert adverts advertisement sponsor sponsored promo"),
    "form": ("form", "form newsletter subscribe signup login search"),
    "comments": (
        "section",
        "comments comment discussion replies reply responses thread",
    ),
    "share": ("div", "share sharing social tags"),
}
_PAGE_SECTIONS = _BOILERPLATE_SECTIONS | {
    "article": ("article", "article post entry story content text body prose"),
    "main": ("main", "main content primary"),
    "box": (
        "div",
        "wrapper wrap container inner row col column box block item page site section",
    ),
}
_BOILERPLATE_TOKENS = frozenset(
    [
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        "button",
        "select",
        "textarea",
        "dialog",
    ]
    + [
        f".{name}"
        for _, names in _BOILERPLATE_SECTIONS.values()
        for name in names.split()
    ]
)
_HEADER_TOKENS = frozenset(["header", ".header"])

# Typical boilerplate phrases by section.
_BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve this site.",
        "By continuing you accept our terms.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save!"),
    "footer": ("© All rights reserved.", "Copyright", "Privacy policy · Terms of use"),
    "form": ("Subscribe to our newsletter", "Sign in", "Search"),
    "comments": ("Comments", "Leave a reply", "Reader comments"),
    "sidebar": ("Related", "Most popular", "Read more"),
}

# Private-use sentinel character that identifies main-text blocks after parsing.
_MAIN_TEXT_MARKER = "\ue000"


def label_by_landmarks(blocks: list[Block]) -> LabelledPage | None:
    """Label non-boilerplate blocks in ``article`` as main text, falling back to ``main``."""
    for landmark in ("article", "main"):
        labels = [
            landmark in block.path and not _is_boilerplate(block) for block in blocks
        ]
        if any(labels):
            return blocks, labels
    return None


def _is_boilerplate(block: Block) -> bool:
    path = block.path - _HEADER_TOKENS if block.tag == "h1" else block.path
    return not _BOILERPLATE_TOKENS.isdisjoint(path)


class LayoutGenerator:
    """Generate labelled synthetic pages with random layouts from the given texts."""

    def __init__(self, texts: Sequence[str], seed: int = 42) -> None:
        self._random = Random(seed)
        self._texts = [text.replace(_MAIN_TEXT_MARKER, "_").split() for text in texts]
        self._landmark_share = self._name_share = 1.0

    def page(self) -> LabelledPage:
        """Generate a random page and return its blocks and labels."""
        markup_probabilities = [
            (1.0, 0.2),
            (0.9, 0.9),
            (0.5, 0.6),
            (0.0, 1.0),
            (0.0, 0.6),
            (0.0, 0.0),
        ]
        self._landmark_share, self._name_share = self._random.choice(
            markup_probabilities
        )
        maybe = self._maybe
        top = [
            maybe(0.3, self._notice),
            maybe(0.6, self._header),
            maybe(0.8, self._menu),
        ]
        main_content = (
            maybe(0.3, self._advert) + self._article() + maybe(0.4, self._comments)
        )
        columns = [
            self._part("main", main_content) if self._chance(0.5) else main_content
        ]
        columns += [maybe(0.5, self._sidebar), maybe(0.2, self._advert)]
        self._random.shuffle(top)
        self._random.shuffle(columns)
        if self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        bottom = [
            maybe(0.25, self._form),
            maybe(0.85, self._footer),
            maybe(0.15, self._notice),
        ]
        html = self._boxed("".join([*top, self._boxed("".join(columns)), *bottom]))
        blocks = parse_blocks(self._story() if self._chance(0.06) else html)
        unmarked_blocks = [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ]
        return unmarked_blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks]

    def _article(self) -> str:
        trailing_boilerplate = self._maybe(0.15, self._share) + self._maybe(
            0.12, self._comments
        )
        return self._part("article", self._story() + trailing_boilerplate)

    def _story(self) -> str:
        title_tag = self._random.choice(["h1", "h1", "h1", "h2"])
        title = (
            f"<{title_tag}>{_MAIN_TEXT_MARKER}{self._words(12)}</{title_tag}>"
            if self._chance(0.85)
            else ""
        )
        if title_tag == "h1" and self._chance(0.15 * self._landmark_share):
            title = f"<header>{title}</header>"
        template = self._random.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br><br>"]
        )
        boilerplate_renderers = (
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._share,
            self._notice,
        )

        def render_paragraph() -> str:
            if self._chance(0.1):
                # Articles can quote boilerplate phrases, so the classifier must not rely on text alone.
                return template.format(
                    _MAIN_TEXT_MARKER
                    + self._random.choice(sum(_BOILERPLATE_PHRASES.values(), ()))
                )
            link = (
                f" <a>{self._words(3)}</a> {self._words(30)}"
                if self._chance(0.2)
                else ""
            )
            return template.format(
                _MAIN_TEXT_MARKER + self._words(self._random.choice([8, 60, 90])) + link
            )

        def render_body_element() -> str:
            if self._chance(0.08 * max(self._name_share, 0.2)):
                return self._random.choice(boilerplate_renderers)()
            return self._feature() if self._chance(0.3) else render_paragraph()

        body = render_paragraph() + self._several(
            0, self._random.choice([1, 6, 14]), render_body_element
        )
        return title + self._random.choice(
            [body, self._boxed(body), f"<section>{body}</section>"]
        )

    def _feature(self) -> str:
        def render_text(template: str, max_words: int) -> str:
            return template.format(_MAIN_TEXT_MARKER + self._words(max_words))

        tag = self._random.choice(
            "h2 h2 h3 h4 ul ul ul ol blockquote pre table figure".split()
        )
        if tag in ("ul", "ol"):
            inner_html = self._several(2, 5, lambda: render_text("<li>{}</li>", 20))
        elif tag == "table":
            inner_html = self._several(
                1,
                3,
                lambda: "<tr>" + render_text("<td>{}", 5) + render_text("<td>{}", 9),
            )
        elif tag == "figure":
            inner_html = render_text("<img><figcaption>{}</figcaption>", 15)
        elif tag == "blockquote":
            inner_html = render_text(self._random.choice(["{}", "<p>{}</p>"]), 40)
        else:
            inner_html = render_text("{}", 30 if tag == "pre" else 8)
        return f"<{tag}>{inner_html}</{tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _share(self) -> str:
        return self._part("share", self._links(1))

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "a", "p"])
        tagline = f"<p>{self._words(10)}</p>" if self._chance(0.4) else ""
        site_name = f"<{tag}>{self._words(3)}</{tag}>"
        return self._part("header", site_name + tagline + self._maybe(0.4, self._menu))

    def _footer(self) -> str:
        return self._part(
            "footer", self._maybe(0.4, self._links, 2) + self._remark("footer")
        )

    def _notice(self) -> str:
        button = f"<button>{self._words(2)}</button>" if self._chance(0.5) else ""
        return self._part("notice", self._remark("notice") + button)

    def _advert(self) -> str:
        link = f"<a>{self._words(10)}</a>"
        return self._part(
            "advert", link if self._chance(0.3) else self._remark("advert")
        )

    def _form(self) -> str:
        fields = (
            f"<label>{self._words(3)}</label><input><button>{self._words(2)}</button>"
        )
        return self._part("form", f"<form>{self._remark('form')}{fields}</form>")

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            return f"<h4><a>{self._words(8)}</a></h4><p>{self._words(30)}</p>"

        about = f"<p>{self._words(50)}</p>"
        inner_html = self._random.choice(
            [self._links(8), self._several(1, 3, render_teaser), about]
        )
        return self._part("sidebar", self._heading("sidebar") + self._boxed(inner_html))

    def _comments(self) -> str:
        landmark = "article" if self._landmark_share else "div"
        tag = self._random.choice(["div", "div", "li", landmark])
        class_attr = self._name("comments")
        author_template = self._random.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        reply_link = self._random.choice(["<a>Reply</a>", ""])

        def render_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._words(60)}</p>")
            return f"<{tag}{class_attr}>{author_template.format(self._words(3))}{body}{reply_link}</{tag}>"

        return self._part(
            "comments", self._heading("comments") + self._several(1, 5, render_comment)
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(2, 7, lambda: f"<a>{self._words(max_words)}</a> | ")
        return f"<ul>{self._several(2, 7, lambda: f'<li><a>{self._words(max_words)}</a></li>')}</ul>"

    def _heading(self, section: str) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        text = self._random.choice(
            [*_BOILERPLATE_PHRASES[section], self._words(3), self._words(3)]
        )
        return f"<{tag}>{text}</{tag}>" if self._chance(0.7) else ""

    def _remark(self, section: str) -> str:
        text = f"{self._random.choice([*_BOILERPLATE_PHRASES[section], '', ''])} {self._words(25)}"
        return f"<p>{text}</p>" if self._chance(0.4) else text

    def _part(self, section: str, inner_html: str) -> str:
        tag = (
            _PAGE_SECTIONS[section][0] if self._chance(self._landmark_share) else "div"
        )
        return f"<{tag}{self._name(section)}>{inner_html}</{tag}>"

    def _name(self, section: str) -> str:
        sections = [section, "box"] if self._chance(0.25) else [section]
        class_name = "-".join(
            self._random.choice(_PAGE_SECTIONS[key][1].split()) for key in sections
        )
        return f' class="{class_name}"' if self._chance(self._name_share) else ""

    def _boxed(self, inner_html: str) -> str:
        return self._part("box", inner_html) if self._chance(0.4) else inner_html

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._texts)
        count = self._random.randint(
            1, min(max_words, 4) if self._chance(0.2) else max_words
        )
        return escape(
            " ".join(words[-count:] if self._chance(max_words / 30) else words[:count])
        )

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, render: Callable[..., str], *args: int) -> str:
        return render(*args) if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
