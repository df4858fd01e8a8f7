"""Generate training examples for the block labeller without manual annotation.

Pages whose markup identifies the article are weakly labelled from that markup. To cover layouts with
little or no semantic markup, text from those pages is also inserted into random synthetic layouts, where
the labels are known by construction.
"""

import random
import string
from collections.abc import Iterator, Sequence
from html import escape

from starmart.llm.html_blocks import SECTION_KEYWORDS, PATH_BIT, Block, leaf_blocks

Example = tuple[list[Block], list[bool]]

HEADER_MASK = PATH_BIT["header"] | PATH_BIT[".header"]
BOILERPLATE_MASK = sum(
    PATH_BIT[name]
    for name in ("aside", "button", "dialog", "footer", "form", "header", "menu", "nav")
    + tuple(f".{section}" for section in SECTION_KEYWORDS if section != "story")
)

# Page section -> (semantic tags, equivalent class names).
SECTION_MARKUP = {
    "story": (
        ("article", "article", "main"),
        ("content", "post", "entry-content", "article-body"),
    ),
    "menu": (("nav", "nav", "menu"), ("menu", "navbar", "main-nav", "breadcrumb")),
    "header": (("header",), ("header", "masthead", "site-header")),
    "footer": (("footer",), ("footer", "site-footer", "legal")),
    "sidebar": (("aside",), ("sidebar", "related-posts", "widget", "share")),
    "notice": (("dialog", "", ""), ("cookie-notice", "consent", "banner")),
    "advert": (("aside", "", ""), ("ad", "ad-slot", "sponsored-content", "promo")),
    "form": (("form",), ("newsletter", "search")),
    "comments": (("",), ("comments", "post-comments", "discussion")),
}
# Class names on an article or its wrapper that misleadingly contain a boilerplate keyword.
MISLEADING_NAMES = (
    *(
        "sidebar-left",
        "content-sidebar",
        "comments-enabled",
        "ad-free",
        "fixed-header",
        "menu-push",
    ),
    *("sticky-footer", "modal-host"),
)
ARTICLE_TAG_WEIGHTS = {
    "p": 50,
    "h2": 3,
    "h3": 2,
    "li": 3,
    "blockquote": 2,
    "pre": 1,
    "td": 1,
    "div": 2,
}
ARTICLE_LENGTHS = (1, 2, 3, 5, 8, 14, 24)
BOILERPLATE_PHRASES = {
    "menu": ("Home", "About", "Contact", "News", "Log in", "Next page"),
    "footer": (
        "© 2020 Example. All rights reserved.",
        "Privacy policy",
        "Terms of use",
    ),
    "sidebar": ("Related articles", "Most read", "Share this", "Archive"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save 20%!"),
    "form": ("Subscribe to our newsletter", "Your e-mail address", "Search"),
    "comments": ("Comments", "3 replies", "Leave a comment"),
}
# Private-use sentinel character that marks article blocks while a synthetic page is parsed.
ARTICLE_MARKER = chr(0xE000)


def infer_labels_from_markup(blocks: list[Block]) -> list[bool] | None:
    """Label non-boilerplate blocks inside article markup as True. Return None if there are no such blocks."""
    for name in ("article", "main", ".story"):
        labels = [
            bool(block.path & PATH_BIT[name]) and not _is_boilerplate(block)
            for block in blocks
        ]
        if any(labels):
            return labels
    return None


def _is_boilerplate(block: Block) -> bool:
    """Check whether a block is in a boilerplate section. Headers are ignored for h1/h2 to retain headlines."""
    return bool(
        block.path
        & BOILERPLATE_MASK
        & ~(HEADER_MASK if block.tag in ("h1", "h2") else 0)
    )


def generate_layout_examples(
    texts: Sequence[str], n_examples: int, seed: int = 0
) -> Iterator[Example]:
    """Yield labelled synthetic pages, filling every section from ``texts``, or with random words if it is empty."""
    rng = random.Random(seed)
    for _ in range(n_examples):
        blocks = leaf_blocks(_PageGenerator(rng, texts).page())
        labels = [block.text.startswith(ARTICLE_MARKER) for block in blocks]
        for block in blocks:
            block.text = block.text.removeprefix(ARTICLE_MARKER)
        yield blocks, labels


class _PageGenerator:
    """Generates one random page whose sections use semantic tags, descriptive classes or neither."""

    def __init__(self, rng: random.Random, texts: Sequence[str]):
        self.draw = rng
        self.texts = texts
        self.naming = rng.choice(("tags", "tags", "classes", "classes", "none", "none"))

    def page(self) -> str:
        above = self._some(self.header, self.menu, self.notice, self.advert)
        left, right = self.draw.sample([self._some(self.sidebar), ""], 2)
        below = self._some(self.comments, self.advert, self.form)
        if self._chance(0.15):
            below = self._section(self._heading("sidebar") + self._teasers()) + below
        if self._chance(0.1):
            middle = (
                f"<table><tr><td>{left}<td>{self.story()}{below}<td>{right}</table>"
            )
        else:
            middle = self._frame(left + self._wrapper(self.story() + below) + right)
        overlay = self.notice() if self._chance(0.15) else ""
        if self.naming != "none" and self._chance(0.1):
            # Drop the end tag so that the last section above the article encloses the rest of the page.
            above = above.rpartition("</")[0]
        body = self._frame(above + middle + self._some(self.footer) + overlay)
        if self._chance(0.08):
            body = f'<form id="{self.draw.choice(("", "form1"))}">{body}</form>'
        return f"<body>{body}" if self._chance(0.9) else body

    def story(self) -> str:
        tags = self.draw.choices(
            list(ARTICLE_TAG_WEIGHTS),
            ARTICLE_TAG_WEIGHTS.values(),
            k=self.draw.choice(ARTICLE_LENGTHS) - 1,
        )
        fragments = [self._story_block(tag) for tag in ("p", *tags)]
        if self._chance(0.15):
            fragments = [self._section(fragment) for fragment in fragments]
        if self.naming != "none":
            for build_boilerplate in (
                self.advert,
                self.sidebar,
                self.form,
                self.notice,
                self.menu,
            ):
                if self._chance(0.15):
                    fragments.insert(
                        self.draw.randint(0, len(fragments)), build_boilerplate()
                    )
            fragments += [
                build() for build in (self.footer, self.comments) if self._chance(0.15)
            ]
        headline = (
            self._story_block(self.draw.choice(("h1", "h1", "h1", "h2")))
            if self._chance(0.85)
            else ""
        )
        if headline and self.naming != "none" and self._chance(0.15):
            headline = headline.replace(">", ' class="entry-title">', 1)
        if headline and self.naming != "none" and self._chance(0.25):
            headline = self._part(
                "header", headline + self._some(lambda: f"<div>{self._phrase()}</div>")
            )
        body = "".join(fragments)
        if self._chance(0.08):
            body = body.replace("<p>", "<div>").replace("</p>", "</div>")
        extra_class = (
            self.draw.choice(MISLEADING_NAMES) if headline and self._chance(0.1) else ""
        )
        return self._part(
            "story",
            headline + (self._wrapper(body) if self._chance(0.5) else body),
            extra_class,
        )

    def menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def header(self) -> str:
        site_name = self._block(("h1", "div", "p"), self._maybe_link(self._phrase()))
        slogan = self._block(("p", "div"), self._phrase()) if self._chance(0.6) else ""
        return self._part("header", site_name + slogan + self._some(self.menu))

    def footer(self) -> str:
        line = self._block(
            ("p", "div", "span"),
            self.draw.choice(("© ", "")) + self._stock("footer", 16),
        )
        return self._part("footer", self._some(lambda: self._links("footer", 3)) + line)

    def sidebar(self) -> str:
        teaser = self._block(("p",), self._sentence(40)) if self._chance(0.4) else ""
        if self._chance(0.25):
            teaser = self._teasers()
        links = (
            self._links("menu", 8) if self.naming == "none" or self._chance(0.7) else ""
        )
        return self._part("sidebar", self._heading("sidebar") + teaser + links)

    def notice(self) -> str:
        button = self.draw.choice(
            ("<button>OK</button>", ' <a href="#">Accept</a>', "")
        )
        return self._part(
            "notice", self._block(("p", "span"), self._stock("notice", 25)) + button
        )

    def advert(self) -> str:
        offer = self._maybe_link(self._stock("advert", 20))
        if self.naming != "none" and self._chance(0.2):
            return f'<span class="{self.draw.choice(SECTION_MARKUP["advert"][1])}">{offer}</span>'
        return self._part("advert", self._block(("p", "span", "span"), offer))

    def form(self) -> str:
        fields = (
            self._block(("label", "p", "h3"), self._stock("form", 12))
            + "<input><button>Send</button>"
        )
        return self._part(
            "form", fields if self.naming == "tags" else f"<form>{fields}</form>"
        )

    def comments(self) -> str:
        tag = self.draw.choice(
            ("div", "li", "article") if self.naming == "tags" else ("div", "li")
        )
        has_author = self.naming == "none" or self._chance(0.6)
        class_name = "comment" if self.naming != "none" and self._chance(0.5) else ""
        entries = []
        for _ in range(self.draw.randint(1, 5)):
            author = (
                self._block(("div", "b"), self._maybe_link(self._phrase(2)))
                if has_author
                else ""
            )
            entries.append(
                f'<{tag} class="{class_name}">{author}<p>{self._sentence(120)}</p></{tag}>'
            )
        return self._part("comments", self._heading("comments") + "".join(entries))

    def _story_block(self, tag: str) -> str:
        if tag in ("li", "td"):
            texts = [self._sentence(30) for _ in range(self.draw.randint(2, 4))]
            items = "".join(f"<{tag}>{ARTICLE_MARKER}{text}" for text in texts)
            list_tag = self.draw.choice(("ul", "ol"))
            return (
                f"<{list_tag}>{items}</{list_tag}>"
                if tag == "li"
                else f"<table><tr>{items}</table>"
            )
        text = self._phrase(12) if tag.startswith("h") else self._sentence(400)
        if tag == "p" and self._chance(0.15):
            text += f' <a href="#">{self._phrase(3)}</a>.'
        return f"<{tag}>{ARTICLE_MARKER}{text}</{tag}>"

    def _teasers(self) -> str:
        tag = "article" if self.naming == "tags" else "div"
        class_name = (
            self.draw.choice(("teaser", "post", "")) if self.naming != "none" else ""
        )
        heading = self.draw.choice(("h2", "h3", "h4"))
        entries = (
            f'<{heading}><a href="#">{self._phrase()}</a></{heading}><p>{self._sentence(20)}</p>'
            for _ in range(self.draw.randint(2, 4))
        )
        return "".join(
            f'<{tag} class="{class_name}">{entry}</{tag}>' for entry in entries
        )

    def _section(self, inner_html: str) -> str:
        for _ in range(self.draw.randint(1, 2)):
            inner_html = self._block(("section", "div"), inner_html)
        return inner_html

    def _part(self, section: str, inner_html: str, extra_class: str = "") -> str:
        tag, class_name = map(self.draw.choice, SECTION_MARKUP[section])
        if self.naming == "tags" and tag:
            return f'<{tag} class="{self.draw.choice(("", "", class_name, self._word()))} {extra_class}">{inner_html}</{tag}>'
        tag = self.draw.choice(("div", "div", "section"))
        if self.naming == "none":
            class_name = self.draw.choice((self._word(), ""))
            extra_class = ""
        return f'<{tag} class="{class_name} {extra_class}">{inner_html}</{tag}>'

    def _frame(self, inner_html: str) -> str:
        if self.naming != "none" and self._chance(0.12):
            return (
                f'<div class="{self.draw.choice(MISLEADING_NAMES)}">{inner_html}</div>'
            )
        return self._wrapper(inner_html)

    def _wrapper(self, inner_html: str) -> str:
        if self.naming == "tags" and self._chance(0.15):
            return f"<main>{inner_html}</main>"
        class_name = (
            "content" if self.naming != "none" and self._chance(0.4) else self._word()
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._chance(0.4)
            else inner_html
        )

    def _links(self, section: str, max_words: int) -> str:
        links = [
            f'<a href="#">{self._stock(section, max_words)}</a>'
            for _ in range(self.draw.randint(2, 7))
        ]
        if self._chance(0.7):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return f"<div>{' | '.join(links)}</div>"

    def _heading(self, section: str) -> str:
        return (
            self._block(("h2", "h3", "h4"), self._stock(section, 3))
            if self._chance(0.7)
            else ""
        )

    def _block(self, tags: tuple[str, ...], inner_html: str) -> str:
        tag = self.draw.choice(tags)
        return f"<{tag}>{inner_html}</{tag}>"

    def _maybe_link(self, inner_html: str) -> str:
        return f'<a href="#">{inner_html}</a>' if self._chance(0.4) else inner_html

    def _stock(self, section: str, max_words: int) -> str:
        return (
            self.draw.choice(BOILERPLATE_PHRASES[section])
            if self._chance(0.35)
            else self._sentence(max_words)
        )

    def _phrase(self, max_words: int = 6) -> str:
        return self._sentence(self.draw.randint(1, max_words))

    def _sentence(self, max_words: int) -> str:
        if self.texts:
            text = self.draw.choice(self.texts).replace(ARTICLE_MARKER, "?")
        else:
            text = " ".join(self._word() for _ in range(self.draw.randint(3, 60))) + "."
        words = text.split(maxsplit=max_words)[:max_words]
        full_stop = (
            "." if len(words) > 8 and words[-1].isalpha() and self._chance(0.8) else ""
        )
        return escape(" ".join(words)) + full_stop

    def _word(self) -> str:
        return "".join(
            self.draw.choices(string.ascii_lowercase, k=self.draw.randint(4, 8))
        )

    def _some(self, *builders) -> str:
        return "".join(
            build()
            for build in self.draw.sample(builders, len(builders))
            if self._chance(0.65)
        )

    def _chance(self, probability: float) -> bool:
        return self.draw.random() < probability
