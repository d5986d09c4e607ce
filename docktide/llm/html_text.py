"""Extract the main article text from a web page by scoring its DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with decaying
weights. A container's score is discounted by its link density. The best container is kept along with any siblings
that score well or look like prose, and the boilerplate inside them is removed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.batches import map_texts
from docktide.llm.markup import Token, parse_attributes, unescape_text, tokenize_html

# HTML tags grouped by their role in extraction. All other tags are inline and do not end a text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
PROSE_GROUP_TAGS = frozenset(
    "ul ol dl blockquote figure table thead tbody tfoot tr".split()
)
CONTAINER_TAGS = frozenset(
    "article main section div td th center details hgroup fieldset".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BLOCK_TAGS = PARAGRAPH_TAGS | PROSE_GROUP_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
BREAK_TAGS = frozenset(("br", "hr"))
WIDGET_TAGS = frozenset(
    "button select label svg template object video audio canvas".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open ``p``.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords in a class, id or role that identify adverts (which may be inline), other boilerplate, and main content.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo share".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search skip
    header banner masthead footer foot contentinfo copyright legal disclaimer
    sidebar side aside rail complementary widget widgets related recommended trending popular
    cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay paywall
    newsletter subscribe signup login sharing social
    comment comments commentlist reply replies respond responses discussion disqus""".split()
)
ARTICLE_WORDS = frozenset("article post entry story".split())
CONTENT_WORDS = ARTICLE_WORDS | frozenset("main content body text prose".split())

# State and topic classes, such as "has-sidebar" or "tag-cookies", do not describe the element's role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Score multiplier and additive bonus for a container that is marked as content or contains the title.
CONTENT_FACTOR, CONTENT_BONUS = 1.5, 5

# Fraction of the best container's score that a sibling's direct paragraphs must exceed.
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column containing the article extracted from each row's full ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    HTML entities are decoded, whitespace within a block is collapsed to one space, and blocks are joined with a
    newline in document order. If containers tie on score, the first is chosen.

    A null, empty or boilerplate-only page yields an empty string. There is no limit on nesting depth or length. An
    existing ``text`` column is overwritten; other columns, duplicate rows and an empty DataFrame pass through.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article_text(html.decode(errors="replace"))
                for html in batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, F.col("html"), "string"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = _parse_blocks(html)
    _unmark_layout_wrappers(elements, blocks)
    parents = {element.parent for element in elements}
    for element in elements[1:]:
        element.furniture |= element.parent.furniture
        # Treat a text-only div as a paragraph.
        if (
            element.tag == "div"
            and element not in parents
            and element.parent.parent
            and not element.content
        ):
            element.tag = "p"
    blocks = [
        block
        for block in blocks
        if not block.owner.furniture and not block.owner.in_title_area
    ]
    if not blocks:
        return ""
    _accumulate_char_counts(elements, blocks)
    for block in blocks:
        _propagate_score(block)

    selected = _expand_to_siblings(_find_best_container(elements), elements)
    for element in elements[1:]:
        is_link_list = (
            element.tag not in PARAGRAPH_TAGS
            and element.link_density > MAX_LINK_DENSITY
        )
        if element.parent in selected and not is_link_list:
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.owner in selected)


@dataclass(eq=False, repr=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    names: str = ""
    furniture: bool = False
    content: bool = False
    article: "_Element | None" = None
    in_title_area: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


@dataclass(slots=True)
class _TextBlock:
    owner: _Element
    text: str
    link_chars: int


def _parse_blocks(html: str) -> tuple[list[_Element], list[_TextBlock]]:
    """Parse HTML into block elements (in document order, root first) and the text blocks between their tags."""
    elements, blocks = [_Element("body", None)], []
    current, open_counts, parts, link_chars, in_link = (
        elements[0],
        Counter(),
        [],
        0,
        False,
    )

    def close_current() -> str:
        nonlocal current
        closed_tag, current = current.tag, current.parent
        open_counts[closed_tag] -= 1
        return closed_tag

    for raw_text, tag, is_end_tag, attributes in _strip_inline_boilerplate(
        list(tokenize_html(html))
    ):
        if raw_text:
            parts.append(unescape_text(raw_text))
            link_chars += len(parts[-1].strip()) if in_link else 0
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag not in BLOCK_TAGS and tag not in BREAK_TAGS:
            continue
        if text := " ".join("".join(parts).split()):
            blocks.append(_TextBlock(current, text, min(link_chars, len(text))))
            in_link = False
        parts, link_chars = [], 0
        if is_end_tag:
            while open_counts[tag] and close_current() != tag:
                pass
        elif tag in BLOCK_TAGS:
            while current.tag == "p" or current.tag in _IMPLICITLY_CLOSED_BY.get(
                tag, ()
            ):
                close_current()
            current = _open(
                tag, current, parse_attributes(attributes) if attributes else {}
            )
            elements.append(current)
            open_counts[tag] += 1
    if text := " ".join("".join(parts).split()):
        blocks.append(_TextBlock(current, text, min(link_chars, len(text))))
    return elements, blocks


def _strip_inline_boilerplate(tokens: list[Token]) -> Iterator[Token]:
    """Remove widgets, hidden inline elements and inline adverts without splitting the surrounding paragraph."""
    open_stacks, start_to_end = defaultdict(list), {}
    for i, (_, tag, is_end_tag, _) in enumerate(tokens):
        if not is_end_tag:
            open_stacks[tag].append(i)
        elif open_stacks[tag]:
            start_to_end[open_stacks[tag].pop()] = i

    i = 0
    while i < len(tokens):
        raw_text, tag, _, attributes = token = tokens[i]
        if (
            tag
            and tag not in BLOCK_TAGS
            and tag not in ("html", "body")
            and i in start_to_end
        ):
            parsed_attrs = parse_attributes(attributes)
            if (
                tag in WIDGET_TAGS
                or _is_hidden(parsed_attrs)
                or _extract_name_words(parsed_attrs) & ADVERT_WORDS
            ):
                token = (raw_text, "", False, "")
                i = start_to_end[i]
        yield token
        i += 1


def _open(tag: str, parent: _Element, attributes: dict[str, str]) -> _Element:
    words = _extract_name_words(attributes)
    boilerplate_hints = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    element = _Element(tag, parent, attributes.get("class", ""))
    element.content = not boilerplate_hints and (
        tag in ("article", "main") or bool(words & CONTENT_WORDS)
    )
    element.article = (
        element
        if tag == "article" or (element.content and words & ARTICLE_WORDS)
        else parent.article
    )
    # Unlike the page header, an article's header contains its title, so it is not boilerplate.
    is_title_area = boilerplate_hints == {"header"} and bool(
        parent.article or parent.content or words & CONTENT_WORDS - {"main"}
    )
    element.in_title_area = is_title_area or (
        parent.in_title_area and tag not in HEADING_TAGS
    )
    element.furniture = _is_hidden(attributes) or (
        bool(boilerplate_hints) and not is_title_area
    )
    return element


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    )
    return (
        {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
        }
        if names
        else set()
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"]
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


def _unmark_layout_wrappers(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    """Clear the boilerplate flag on forms and misleadingly named containers that only provide layout.

    A layout wrapper contains an ``h1`` or ``main`` element and most of the page's non-link text.
    """
    _accumulate_char_counts(elements, blocks)
    prose_chars = elements[0].chars - elements[0].link_chars
    landmark_ancestors = {
        element for element in elements if element.tag in ("main", "h1")
    }
    for element in reversed(elements[1:]):
        if element in landmark_ancestors:
            landmark_ancestors.add(element.parent)
            if (
                element.tag in CONTAINER_TAGS | {"form"}
                and 2 * (element.chars - element.link_chars) > prose_chars
            ):
                element.furniture = False


def _accumulate_char_counts(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    """Recompute the total and link character counts of each element's subtree from ``blocks``."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _propagate_score(block: _TextBlock) -> None:
    score = 1 + sum(map(block.text.count, ",，、،")) + len(block.text) / 100
    if block.owner.tag in ("li", "dt", "dd", "td", "th"):
        # Table cells and list items are short and numerous, so they get no base score.
        score -= 1
    ancestor = block.owner.parent if block.owner.tag in PARAGRAPH_TAGS else block.owner
    container_chars = ancestor.chars
    for weight in ANCESTOR_SCORE_WEIGHTS:
        if ancestor:
            ancestor.points += weight * score
            # Paragraphs count as direct for a wrapper that adds no text, but not for a thread of separately wrapped comments.
            ancestor.own_points += score * (
                ancestor.chars == container_chars
                and block.owner.tag not in HEADING_TAGS
            )
            ancestor = ancestor.parent


def _find_best_container(elements: list[_Element]) -> _Element:
    title_containers = {
        title.parent
        for title in elements
        if title.tag == "h1" and 0 < 2 * title.chars < title.parent.chars
    }

    def score_container(element: _Element) -> float:
        is_boosted = element.content or element in title_containers
        score = (
            CONTENT_FACTOR * element.points + CONTENT_BONUS
            if is_boosted
            else element.points
        )
        return score * (1 - element.link_density)

    best = max((element for element in elements if element.points), key=score_container)
    # Expand a section to its enclosing article, and a list or blockquote to its surrounding container.
    best = best.article or best
    while best.parent and (
        best.tag in PROSE_GROUP_TAGS
        or best.tag in PARAGRAPH_TAGS
        or best.parent.chars == best.chars
    ):
        best = best.parent
    return best


def _expand_to_siblings(best: _Element, elements: list[_Element]) -> set[_Element]:
    """Return the best container and the siblings that continue its text, with stricter rules if it is marked as content."""
    is_marked_content = any(
        element.content and element.chars == best.chars for element in elements
    )
    # If a non-root parent has no links outside the best container, treat any paragraph in it as article text.
    parent_adds_no_links = (
        best.parent and best.parent.parent and best.parent.link_chars == best.link_chars
    )
    min_score = 0 if parent_adds_no_links else SIBLING_SCORE_RATIO * best.points

    def should_include(sibling: _Element) -> bool:
        if sibling.link_density > MAX_LINK_DENSITY:
            return False
        if sibling.tag in HEADING_TAGS or sibling.content:
            return True
        if sibling.tag in PARAGRAPH_TAGS or sibling.tag in PROSE_GROUP_TAGS:
            return best.tag not in ("article", "main")
        has_same_markup = (sibling.tag, sibling.names) == (best.tag, best.names) and (
            best.names or best.tag == "section"
        )
        score = sibling.own_points * (1 - sibling.link_density)
        return bool(has_same_markup) or (not is_marked_content and score > min_score)

    return {best} | {
        element
        for element in elements[1:]
        if element.parent is best.parent and should_include(element)
    }
