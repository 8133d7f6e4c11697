"""Parse possibly malformed HTML into a list of text blocks, each with its enclosing element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# HTML tag categories.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark math nobr picture q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any other block-level tag closes only a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Common suffixes of boilerplate keywords, as in "navbar".
_NAME_SUFFIX = re.compile(
    "(area|bar|block|box|form|links|list|section|slot|unit|wrap|wrapper)$"
)
# Keywords that indicate the main article.
_ARTICLE_NAMES = frozenset("article entry post story".split())
# Modifiers showing that a name describes the content rather than the element's role, as in "has-sidebar".
_MODIFIER_WORDS = frozenset("and category has no tag with without".split())
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_TAG_START = re.compile("<[A-Za-z/!]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A form with more characters than this may wrap the whole page.
_FORM_CHARS = 500


@dataclass(eq=False)
class Element:
    tag: str
    parent: "Element | None"
    name: str = ""  # first CSS class, letters only
    holder: "Element | None" = None  # nearest block-level ancestor, for inline elements
    in_article: bool = False
    article: "Element | None" = (
        None  # the nearest article element, which may be this one
    )
    named_article: bool = False
    linked: bool = False
    suspect: bool = False  # likely boilerplate, unless it wraps the article
    muted: bool = False
    holds_article: bool = False
    chars: int = 0

    @property
    def block(self) -> "Element":
        return self.holder or self

    @property
    def container(self) -> "Element | None":
        """The nearest ancestor that contains additional text."""
        ancestor = self.parent
        while ancestor and ancestor.chars == self.chars:
            ancestor = ancestor.parent
        return ancestor


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("body", None)
        self.elements = [self.current]
        self.open_tags: Counter[str] = Counter()
        self.breaks = 0
        self.pieces: list[tuple[int, Element, str, bool]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self.breaks += tag in ("br", "hr")
            return
        if tag == self.current.tag == "a":
            self.handle_endtag(tag)
        is_inline = (
            tag in _INLINE_TAGS
            or tag in _NON_CONTENT_TAGS
            or self.current.muted
            and self.current.holder is not None
        )
        if not is_inline:
            self.breaks += 1
            while self.current.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.handle_endtag(self.current.block.tag)
        element = Element(
            tag, self.current, holder=self.current.block if is_inline else None
        )
        _describe(element, {key: value or "" for key, value in attrs})
        self.current = element
        self.elements.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            self.breaks += self.current.holder is None
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self.current.muted:
            self.current.chars += len(data.strip())
            self.pieces.append((self.breaks, self.current, data, self.current.linked))


def _extract_attribute_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's attributes that indicate its role on the page."""
    # A heading's id is derived from its text and does not indicate its role.
    keys = ("class",) if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attributes.get(key, "") for key in keys).split()
    word_sets = ({word.lower() for word in _NAME_WORDS.findall(name)} for name in names)
    return {
        word for words in word_sets if not words & _MODIFIER_WORDS for word in words
    }


def _describe(element: Element, attributes: dict[str, str]) -> None:
    """Set an element's name and classification flags from its tag, attributes and parent."""
    tag, parent = element.tag, element.parent
    words = _extract_attribute_words(tag, attributes) if attributes else set()
    element.name = "".join(
        _NAME_WORDS.findall(attributes.get("class", "").partition(" ")[0])
    )
    element.linked = "href" in attributes if tag == "a" else parent.linked

    is_content_root = tag in ("article", "main") or attributes.get("role") == "main"
    element.in_article = is_content_root or parent.in_article
    element.article = element if tag == "article" else parent.article
    element.named_article = bool(words & _ARTICLE_NAMES)
    element.holds_article = tag == "h1" or is_content_root and tag != "article"

    is_page_level = not (
        element.in_article or element.named_article or parent.named_article
    )
    is_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
    element.muted = (
        parent.muted
        or tag in _NON_CONTENT_TAGS
        or tag in _BOILERPLATE_TAGS
        or is_hidden
        or tag == "header"
        and is_page_level
    )
    has_boilerplate_name = any(
        word in _BOILERPLATE_NAMES or _NAME_SUFFIX.sub("", word) in _BOILERPLATE_NAMES
        for word in words
    )
    is_aria_hidden = attributes.get("aria-hidden") == "true"
    element.suspect = (
        tag == "form"
        or has_boilerplate_name
        or is_aria_hidden
        or "header" in words
        and is_page_level
    )


def _mark_main_article(elements: list[Element]) -> None:
    """Flag secondary articles (comments, teasers) as likely boilerplate and pick a fallback main article if needed."""
    visible = [element for element in elements if not element.muted]
    articles = [element for element in visible if element.tag == "article"]
    articles_with_h1 = {
        element.article for element in visible if element.tag == "h1"
    } - {None}
    for article in articles:
        article.suspect |= bool(articles_with_h1) and article not in articles_with_h1
    if any(element.holds_article for element in visible):
        return
    if len(articles) == 1:
        articles[0].holds_article = not articles[0].suspect
    elif not articles:
        descendant_chars: Counter[Element] = Counter()
        for element in reversed(visible):
            descendant_chars[element.parent] += (
                descendant_chars[element] + element.chars
            )
            element.holds_article = (
                element.tag == "form" and descendant_chars[element] > _FORM_CHARS
            )


def _suppress_boilerplate(root: Element, elements: list[Element]) -> None:
    """Roll up text lengths and suppress likely boilerplate unless it contains the article and most remaining text."""
    for element in reversed(elements):
        element.muted |= element.suspect and not element.holds_article
        if not element.muted:
            element.parent.chars += element.chars
            element.parent.holds_article |= element.holds_article
    for element in elements:
        element.muted |= (
            element.parent.muted or element.suspect and 2 * element.chars <= root.chars
        )


def parse_text_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements, parents first, and its text blocks, excluding boilerplate identified by the markup."""
    parser = _BlockParser()
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    # Python refuses to parse integers with thousands of digits, and such references are not valid characters anyway.
    parser.feed(
        re.sub(
            r"&#[0-9]{100,};?",
            "\ufffd",
            html[: truncated_tag.start()] if truncated_tag else html,
        )
    )
    parser.close()
    root, *elements = parser.elements
    _mark_main_article(elements)
    _suppress_boilerplate(root, elements)

    blocks = []
    for _, text_nodes in groupby(
        (node for node in parser.pieces if not node[1].muted), key=lambda node: node[0]
    ):
        _, parents, texts, link_flags = zip(*text_nodes)
        if text := " ".join("".join(texts).split()):
            link_chars = sum(
                len(" ".join(part.split()))
                for part, is_link in zip(texts, link_flags)
                if is_link
            )
            blocks.append(Block(parents[0].block, text, link_chars))
    return parser.elements, blocks
