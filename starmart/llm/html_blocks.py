"""Parse a web page into leaf blocks: the text segments between block-level tags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
BLOCK_TAGS = (
    *(
        "address",
        "article",
        "aside",
        "blockquote",
        "body",
        "button",
        "caption",
        "center",
        "dd",
        "details",
    ),
    *(
        "dialog",
        "div",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        *HEADINGS,
        "header",
    ),
    *(
        "hr",
        "legend",
        "li",
        "main",
        "menu",
        "nav",
        "ol",
        "p",
        "pre",
        "section",
        "summary",
        "table",
        "td",
    ),
    *("th", "tr", "ul"),
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = {
    "iframe",
    "noscript",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
}
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("td", "th")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}
# Page section -> keywords that commonly identify it in classes, ids and ARIA roles.
SECTION_KEYWORDS = {
    "story": r"article\w*|story|post|entry|main|content",
    "menu": r"nav\w*|\w+nav|menu\w*|\w+menu|breadcrumbs?|pagination|pager|toolbar",
    "header": r"(?:site|page)?header|masthead|topbar",
    "footer": r"foot|\w*footer|copyright|colophon|contentinfo|legal",
    "sidebar": r"side|sidebar|aside|widgets?|related|teasers?|recommend\w*|complementary|share|social|byline",
    "notice": r"notices?|cookies?|consent|gdpr|alert|(?:alert)?dialog|popup|modal|banner",
    "advert": r"ads?|ad(?:box|slot|unit)|advert\w*|sponsor\w*|promo\w*",
    "form": r"form|search|newsletter|subscribe|signup|login",
    "comments": r"comments?|commentlist|replies|reply|responses?|discussion|feedback",
}
SECTION_PATTERN = re.compile(
    "|".join(
        f"(?P<{section}>{keywords})" for section, keywords in SECTION_KEYWORDS.items()
    )
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar or tag-social describe an element's state or metadata, not its role.
STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

# A tag path is a bitmask: one bit per block tag, one per section, and hash buckets for all other tokens.
PATH_BIT = {
    name: 1 << bit
    for bit, name in enumerate(
        [*BLOCK_TAGS, *(f".{section}" for section in SECTION_KEYWORDS)]
    )
}
HASHED_PATH_BITS = 32
# Set when an ancestor has an earlier h1 as a direct child.
BELOW_HEADLINE_BIT = 1 << len(PATH_BIT) + HASHED_PATH_BITS
NUM_PATH_BITS = BELOW_HEADLINE_BIT.bit_length()
SECTION_TAGS = (
    "article",
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "main",
    "menu",
    "nav",
)
SECTION_MASK = sum(
    PATH_BIT[name]
    for name in (*SECTION_TAGS, *(f".{section}" for section in SECTION_KEYWORDS))
)


@dataclass(eq=False)
class Region:
    """An element whose tag or attributes identify it as a page section.

    A path bitmask loses nesting order, so the innermost region is needed to distinguish a form inside an
    article from an article inside a form.
    """

    parts: int


@dataclass
class Element:
    tag: str
    number: int
    path: int
    region: Region
    is_block: bool
    unseen: bool


@dataclass
class Block:
    text: str
    # The path bitmask of this block's element and all its ancestors, and the element's own tag.
    path: int
    tag: str
    link_share: float
    # The sequence number of the element's block-level parent, and the block nesting depth.
    parent: int
    depth: int
    region: Region


def leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed.

    Malformed HTML is parsed on a best-effort basis: missing end tags are implied and unmatched ones ignored.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.stack = [Element("body", 0, 0, Region(0), True, False)]
        # Stack indices by tag, to avoid linear scans of a deep stack.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.holders = self.stack * 2
        self.elements_seen = 0
        self.pieces: list[str] = []
        # The element whose path applies to all buffered text; an inline element if it wraps the whole block.
        self.owner: Element | None = None
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in PATH_BIT:
            self._end_within(("p",), ("button", "template", "noscript"))
        if tag in IMPLIED_END_TAGS:
            self._end_within(*IMPLIED_END_TAGS[tag])
        parent, attributes = self.stack[-1], dict(attrs)
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        is_invisible = parent.unseen or is_hidden or tag in INVISIBLE_TAGS
        element_bits = _element_path_bits(tag, attributes)
        # Custom elements are inline unless they identify a section, e.g. <cookie-notice>.
        is_block = tag in PATH_BIT or "-" in tag and bool(element_bits & SECTION_MASK)
        if is_block and not is_invisible:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        if tag == "h1" and not is_invisible:
            parent.path |= BELOW_HEADLINE_BIT
        self.elements_seen += 1
        region = (
            Region(element_bits & SECTION_MASK)
            if element_bits & SECTION_MASK
            else parent.region
        )
        element = Element(
            tag,
            self.elements_seen,
            parent.path | element_bits,
            region,
            is_block,
            is_invisible,
        )
        if is_block:
            self.holders.append(element)
        self.places[tag].append(len(self.stack))
        self.stack.append(element)

    def handle_endtag(self, tag: str) -> None:
        index = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        while index and len(self.stack) > index:
            element = self.stack[-1]
            if element.is_block:
                if not element.unseen:
                    self.end_block()
                self.holders.pop()
            self.places[self.stack.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        element = self.stack[-1]
        if element.unseen:
            return
        self.pieces.append(data)
        if n_chars := len(data.strip()):
            self.link_chars += n_chars if self.places["a"] else 0
            same_path = self.owner is None or self.owner.path == element.path
            self.owner = element if same_path else self.holders[-1]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; some versions of the base class raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            (parent, container), owner, depth = (
                self.holders[-2:],
                self.owner,
                len(self.holders),
            )
            link_density = min(self.link_chars / len(text), 1)
            self.blocks.append(
                Block(
                    text,
                    owner.path,
                    container.tag,
                    link_density,
                    parent.number,
                    depth,
                    owner.region,
                )
            )
        self.pieces, self.link_chars, self.owner = [], 0, None

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self.places[tag][-1] for tag in tags if self.places[tag]), default=0
        )

    def _end_within(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]
    ) -> None:
        if (index := self._innermost(tags)) and index > self._innermost(boundary_tags):
            self.handle_endtag(self.stack[index].tag)


def _element_path_bits(tag: str, attributes: dict[str, str | None]) -> int:
    """Return the bits an element adds to the path. Non-block elements contribute only section bits."""
    bits = _name_bits(tag) if "-" in tag else 0
    for key in (
        ("class", "id", "role") if attributes and tag not in ("html", "body") else ()
    ):
        bits |= _name_bits(attributes.get(key) or "")
    return bits | PATH_BIT[tag] if tag in PATH_BIT else bits & SECTION_MASK


@lru_cache(maxsize=1_024)
def _name_bits(names: str) -> int:
    bits = 0
    for name in names.split():
        for token in (
            ()
            if name.startswith(STATE_PREFIXES)
            else map(str.lower, NAME_TOKEN_PATTERN.findall(name))
        ):
            if match := SECTION_PATTERN.fullmatch(token):
                bits |= PATH_BIT[f".{match.lastgroup}"]
            else:
                bits |= 1 << len(PATH_BIT) + crc32(token.encode()) % HASHED_PATH_BITS
    return bits
