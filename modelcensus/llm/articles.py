"""Match a page against its host's template to locate the article slot and extract its text."""

from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from typing import NamedTuple

from modelcensus.llm.markup import CONTAINER_TAGS, HEADING_TAGS, TextBlock, Page

TEXT, TAG, CONTAINER = range(3)

# Per-character weights for scoring slots, based on where the text appears.
ARTICLE_TAG_WEIGHT = 3.0
BOILERPLATE_WEIGHT = 0.01
RECORD_WEIGHT = 0.2
TEMPLATE_TEXT_WEIGHT = 0.1

# A block with high link density is treated as a menu entry unless it has one of these tags.
PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre", "td", "th"}
MENU_LINK_DENSITY = 0.7

# Fraction of the prose that the layout column with the headline must exceed to be the article.
MIN_COLUMN_PROSE_RATIO = 0.25


class PageOutline(NamedTuple):
    """A page's structure without its text: tokens, token kinds and each block's prose weight."""

    tokens: list[int]
    kinds: list[int]
    weights: list[float]


class Template(NamedTuple):
    """Tokens grouped by their role in a host's pages. Use the defaults for a standalone page.

    ``printed`` holds the static template text, ``records`` the repeated containers, such as
    comments and teasers, and ``articles`` the slots that usually contain the main content.
    """

    printed: frozenset[int] = frozenset()
    records: frozenset[int] = frozenset()
    articles: frozenset[int] = frozenset()


def build_outline(page: Page) -> PageOutline:
    """Build the page outline used for template inference."""
    kinds, factors = {}, []
    for element in page.elements:
        kinds[element.token] = CONTAINER if element.tag in CONTAINER_TAGS else TAG
        kinds[-element.token] = TAG
        parent_factor = factors[element.parent] if factors else 1.0
        factors.append(
            ARTICLE_TAG_WEIGHT if element.tag in ("article", "main") else parent_factor
        )
    weights = {
        block.token: (len(block.text) - block.linked)
        * factors[block.element]
        * BOILERPLATE_WEIGHT ** page.elements[block.element].furniture
        for block in page.blocks
    }
    return PageOutline(
        page.tokens,
        [kinds.get(token, TEXT) for token in page.tokens],
        [weights.get(token, 0.0) for token in page.tokens],
    )


def prose_weight_by_slot(outline: PageOutline, template: Template) -> dict[int, float]:
    """Sum the prose weight per slot. A slot is a container not repeated in the page or template."""
    counts = Counter(outline.tokens)
    slot, factor = outline.tokens[0], 1.0
    slot_weights, stack = {slot: 0.0}, []
    for token, kind, weight in zip(*outline, strict=True):
        if kind == TEXT:
            slot_weights[slot] += (
                weight
                * factor
                * (TEMPLATE_TEXT_WEIGHT if token in template.printed else 1.0)
            )
        elif token < 0:
            slot, factor = stack.pop()
        else:
            stack.append((slot, factor))
            if kind == CONTAINER and (counts[token] > 1 or token in template.records):
                factor = RECORD_WEIGHT
            elif kind == CONTAINER:
                slot, factor, slot_weights[token] = token, 1.0, 0.0
    return slot_weights


def find_candidate_slots(page: Page, outline: PageOutline) -> list[int]:
    """Return the slots that contain prose of their own and so could hold the page's article.

    Every layout has a body, so the body qualifies only if it has the headline or the most prose.
    """
    elements = page.elements
    slot_weights = prose_weight_by_slot(outline, Template())
    root_tokens = {element.token for element in elements if element.tag in ("", "body")}
    column_tags = CONTAINER_TAGS - {"body"}
    headline_indices = (
        i
        for i, element in enumerate(elements)
        if element.tag == "h1" and not element.furniture
    )
    headline = next(headline_indices, 0)
    is_flat = headline and all(
        elements[i].tag not in column_tags for i in _iter_ancestors(page, headline)
    )
    best_slot = max(slot_weights, key=slot_weights.get)
    return [
        s
        for s in slot_weights
        if s == best_slot or (slot_weights[s] and (is_flat or s not in root_tokens))
    ]


def extract_article_text(page: Page, template: Template) -> str:
    """Extract the article, one block per line, including any headline and lead before its slot."""
    slot_weights = prose_weight_by_slot(build_outline(page), template)
    token = max(
        [slot for slot in slot_weights if slot in template.articles] or slot_weights,
        key=slot_weights.get,
    )
    slot = next(
        index for index, element in enumerate(page.elements) if element.token == token
    )
    _, parent, _, boilerplate_depth = page.elements[slot]
    if (
        slot
        and boilerplate_depth > page.elements[parent].furniture
        and token not in template.articles
    ):
        return ""
    slot = _find_article_column(page, slot, template)
    selected_indices = _select_content_blocks(page, slot, slot_weights)
    # Fall back to all selected blocks: an article on every page of a host looks like template text.
    content_indices = [
        i for i in selected_indices if page.blocks[i].token not in template.printed
    ] or selected_indices
    block_indices = [
        *_find_lead_blocks(page, slot, content_indices, template),
        *content_indices,
    ]
    return "\n".join(page.blocks[index].text for index in block_indices)


def _iter_ancestors(page: Page, index: int) -> Iterator[int]:
    """Yield the indices of an element and its ancestors, excluding the root."""
    while index > 0:
        yield index
        index = page.elements[index].parent


def _find_article_column(page: Page, slot: int, template: Template) -> int:
    """Narrow a slot to the article column when unnamed columns make it span the whole layout.

    The article column has either the headline and enough of the prose, or most of the prose.
    """
    elements = page.elements
    if elements[slot].tag == "article":
        return slot
    prose_chars, block_counts, headline_counts = ([0] * len(elements) for _ in range(3))
    for index, token, text, link_chars in page.blocks:
        if (
            token not in template.printed
            and elements[index].furniture <= elements[slot].furniture
        ):
            is_headline = elements[index].tag == "h1"
            headline_counts[index] += is_headline and not link_chars
            prose_chars[index] += 0 if is_headline else len(text) - link_chars
            block_counts[index] += 1
    children = defaultdict(list)
    for index in range(len(elements) - 1, slot, -1):
        children[parent := elements[index].parent].append(index)
        for totals in (prose_chars, block_counts, headline_counts):
            totals[parent] += totals[index]

    def score_child(child: int) -> tuple[bool, int]:
        return (
            headline_counts[child]
            and prose_chars[child] > MIN_COLUMN_PROSE_RATIO * prose_chars[index],
            prose_chars[child],
        )

    index = slot
    while children[index] and elements[index].tag != "article":
        child = max(children[index], key=score_child)
        has_most_prose = (
            block_counts[child] > 1 and prose_chars[child] > prose_chars[index] / 2
        )
        is_layout = elements[slot].tag in ("", "body") and not headline_counts[index]
        if not (score_child(child)[0] or (is_layout and has_most_prose)):
            break
        index = child
        slot = index if elements[index].tag in CONTAINER_TAGS else slot
    return slot


def _select_content_blocks(
    page: Page, slot: int, slot_tokens: Container[int]
) -> list[int]:
    """Select the blocks in a slot or its enclosing ``article``, excluding boilerplate and menus.

    Repeated containers outside the slot are dropped as comments or teasers. Those inside it are
    kept as article sections.
    """
    elements = page.elements
    region = next(
        (
            index
            for index in _iter_ancestors(page, slot)
            if elements[index].tag == "article"
        ),
        slot,
    )
    slot_elements, region_elements = {slot}, {region}
    for index in range(region + 1, len(elements)):
        tag, parent, token, _ = elements[index]
        if parent in slot_elements:
            slot_elements.add(index)
        elif parent in region_elements and (
            tag not in CONTAINER_TAGS or token in slot_tokens
        ):
            region_elements.add(index)

    def is_content(block: TextBlock) -> bool:
        tag, _, _, boilerplate_depth = elements[block.element]
        is_menu = (
            block.linked >= MENU_LINK_DENSITY * len(block.text)
            and tag not in PROSE_TAGS
        )
        is_inside = block.element in slot_elements or block.element in region_elements
        return (
            is_inside and boilerplate_depth <= elements[slot].furniture and not is_menu
        )

    return [index for index, block in enumerate(page.blocks) if is_content(block)]


def _find_lead_blocks(
    page: Page, slot: int, content_indices: list[int], template: Template
) -> list[int]:
    """Return the indices of the headline and lead paragraphs that precede the content blocks."""
    elements = page.elements
    if not content_indices or any(
        elements[page.blocks[index].element].tag == "h1" for index in content_indices
    ):
        return []
    ancestors = set(_iter_ancestors(page, slot))
    lead_indices = []
    article_ancestors = {
        index for index in ancestors if elements[index].tag in ("article", "main")
    }
    for index in reversed(range(content_indices[0])):
        block = page.blocks[index]
        tag, parent, _, boilerplate_depth = elements[block.element]
        is_content = boilerplate_depth <= elements[slot].furniture
        if block.token in template.printed:
            continue
        if tag == "h1":
            is_article_headline = is_content or not article_ancestors.isdisjoint(
                _iter_ancestors(page, block.element)
            )
            return (
                [index, *reversed(lead_indices)]
                if is_article_headline and not block.linked
                else []
            )
        if tag == "p" and is_content and parent in ancestors:
            lead_indices.append(index)
    return []
