"""Parse an HTML page into block elements, text blocks and the tokens used to compare pages.

Like a browser, the parser tolerates unclosed tags, unmatched tags and truncated pages.
"""

import re
from collections import Counter
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import xxhash

# HTML elements grouped by layout role.
INLINE_TAGS = frozenset(
    "a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input "
    "ins kbd link mark meta nobr param picture q rp rt ruby s samp small source span strike strong "
    "sub sup time track tt u var wbr".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
CONTAINER_TAGS = frozenset(
    {"article", "body", "center", "div", "form", "main", "section", "td"}
)
COLUMN_TAGS = frozenset({"div", "td"})
SKIPPED_TAGS = "button iframe noscript object script select style svg template textarea title".split()

# The open elements that each start tag implicitly closes.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "label", "menu", "nav"}
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)

# A keyword after one of these describes the layout, as in "has-sidebar", and is ignored.
QUALIFIERS = frozenset({"has", "no", "with", "without"})

# A content wrapper needs more prose than this, which excludes mastheads that also have a headline.
WRAPPER_THRESHOLD_CHARS = 200

MARKUP_PATTERN = re.compile(
    r"<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>?"
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in SKIPPED_TAGS
}
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_PATTERN = re.compile(
    r"""(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|.*?display\s*:\s*none""", re.DOTALL
)

# Python rejects integers with thousands of digits. Truncate to eight, which is still beyond Unicode.
NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """A block element. ``token`` hashes its path; ``furniture`` counts the path's boilerplate markers."""

    tag: str
    parent: int
    token: int
    furniture: int


class TextBlock(NamedTuple):
    """The text between two block tags. ``linked`` counts the characters inside links."""

    element: int
    token: int
    text: str
    linked: int


class Page(NamedTuple):
    """Elements and blocks in page order, and the ``tokens`` of all start tags, end tags and blocks.

    Tokens hash the path from the root, so identical tags or texts get different tokens on different
    paths. The token of an end tag is the negative of its start tag's. Unnamed layout columns share
    a path, so those that contain a headline get distinct tokens.
    """

    elements: list[Element]
    blocks: list[TextBlock]
    tokens: list[int]


def parse_page(html: str) -> Page:
    """Parse an HTML page. The first element is always a synthetic root."""
    parser = _PageParser()
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE_TAGS:
            if tag == "a":
                parser.in_link = not is_end_tag
        elif tag in END_TAG_PATTERNS:
            if not is_end_tag and not attributes.endswith("/"):
                position = END_TAG_PATTERNS[tag].search(html, position).end()
        else:
            parser.end_block()
            if is_end_tag:
                parser.close(tag)
            elif tag not in BREAK_TAGS:
                parser.open(tag, attributes)
    parser.text(html[position:])
    parser.end_block()
    parser.close("")
    return _unmark_content_wrappers(parser.page)


def _unmark_content_wrappers(page: Page) -> Page:
    """Clear boilerplate markers on containers that hold a headline and most of the page's prose.

    If every headline is inside boilerplate, a name such as "content-sidebar-wrap" or
    "post comments-open" has caused a false positive.
    """
    elements = page.elements
    headline_indices = {
        idx
        for idx, _, _, link_chars in page.blocks
        if elements[idx].tag == "h1" and not link_chars
    }
    if not headline_indices or not all(
        elements[idx].furniture for idx in headline_indices
    ):
        return page
    prose_chars = [0] * len(elements)
    for block in page.blocks:
        prose_chars[block.element] += len(block.text) - block.linked
    for idx in range(len(elements) - 1, 0, -1):
        prose_chars[elements[idx].parent] += prose_chars[idx]
        if idx in headline_indices:
            headline_indices.add(elements[idx].parent)
    updated = elements[:1]
    threshold = max(prose_chars[0] / 2, WRAPPER_THRESHOLD_CHARS)
    for idx, element in enumerate(elements[1:], 1):
        is_wrapper = (
            element.tag in CONTAINER_TAGS
            and idx in headline_indices
            and prose_chars[idx] > threshold
        )
        is_boilerplate = (
            element.furniture > elements[element.parent].furniture and not is_wrapper
        )
        updated.append(
            element._replace(
                furniture=updated[element.parent].furniture + is_boilerplate
            )
        )
    return page._replace(elements=updated)


class _PageParser:
    def __init__(self):
        self.page = Page([Element("", -1, 1, 0)], [], [1])
        self.path = [0]
        self.open_tags = Counter([""])
        self.nameless_columns = {}
        self.in_link = False
        self.pieces = []
        self.linked = 0

    def text(self, raw: str) -> None:
        self.pieces.append(
            unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw)
        )
        if self.in_link:
            self.linked += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            token = _hash_token(self.page.elements[self.path[-1]].token, "#" + text)
            self.page.blocks.append(
                TextBlock(self.path[-1], token, text, min(self.linked, len(text)))
            )
            self.page.tokens.append(token)
        self.pieces, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        while (
            current_tag := elements[self.path[-1]].tag
        ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
            self.close(current_tag)
        label = tag
        is_boilerplate = tag in BOILERPLATE_TAGS
        if attributes and tag not in ("html", "body"):
            words = [
                word.lower()
                for word in WORD_PATTERN.findall(
                    " ".join(NAME_ATTRIBUTE_PATTERN.findall(attributes))
                )
            ]
            label = " ".join([tag, *words[:2]])
            unqualified_words = (
                word for prev, word in pairwise(["", *words]) if prev not in QUALIFIERS
            )
            has_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(unqualified_words)
            is_boilerplate = (
                is_boilerplate or has_keyword or bool(HIDDEN_PATTERN.match(attributes))
            )
        if tag == "h1" and not (self.open_tags["article"] or self.open_tags["main"]):
            self.name_columns()
        if label in COLUMN_TAGS:
            self.nameless_columns[len(elements)] = len(self.page.tokens)
        parent = elements[self.path[-1]]
        token = _hash_token(parent.token, label)
        elements.append(
            Element(tag, self.path[-1], token, parent.furniture + is_boilerplate)
        )
        self.path.append(len(elements) - 1)
        self.open_tags[tag] += 1
        self.page.tokens.append(token)

    def name_columns(self) -> None:
        """Rehash the tokens of open unnamed columns to distinguish them from their siblings."""
        elements, _, tokens = self.page
        for element_idx, token_idx in self.nameless_columns.items():
            tokens[token_idx] = _hash_token(
                elements[element_idx].token, "with headline"
            )
            elements[element_idx] = elements[element_idx]._replace(
                token=tokens[token_idx]
            )
        self.nameless_columns.clear()

    def close(self, tag: str) -> None:
        self.in_link = False
        while self.open_tags[tag]:
            self.nameless_columns.pop(self.path[-1], None)
            element = self.page.elements[self.path.pop()]
            self.open_tags[element.tag] -= 1
            self.page.tokens.append(-element.token)
            if element.tag == tag:
                break


def _hash_token(parent_token: int, label: str) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), parent_token) >> 1
