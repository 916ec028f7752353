"""Parse a web page into elements and text blocks, and extract its main text using a template."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Skip names like has-sidebar or tag-cookies: they describe contents or topic, not the element's role.
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|with|without|no|tag|category)[_-]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)

# HTML tags grouped by their role in text flow.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split()
)
_LIST_TAGS = frozenset("ul ol dl".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in class, id or role attributes, that mark an element as boilerplate.
_NAMING_ATTRIBUTES = ("class", "id", "role")
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog button select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer "
    "contentinfo sidebar complementary widget related share social notice cookie cookies consent "
    "popup modal ad ads advert advertisement promo sponsor sponsored form newsletter subscribe "
    "comment comments replies".split()
)

Template = Mapping[int, tuple[float, float]]


@dataclass(slots=True)
class Element:
    """All elements of a page that share a DOM path. ``token`` is the path's hash.

    ``chars`` counts characters directly in it or in its paragraphs; ``prose`` excludes link text.
    """

    token: int
    parent: Element | None
    tag: str
    is_furniture: bool = False
    count: int = 0
    chars: int = 0
    prose: int = 0


class Block(NamedTuple):
    """A run of text in an ``element``. ``slot`` is the nearest enclosing non-paragraph element."""

    token: int
    element: Element
    slot: Element
    text: str
    prose: int


class Page:
    """A page's ``elements`` and ``blocks`` in document order. Token hashes are seeded by host."""

    def __init__(self, markup: str, host: int):
        self.root = Element(host, None, "", count=1)
        self.elements = {host: self.root}
        self.blocks: list[Block] = []
        # Stack of open elements, each with its slot and per-tag counts of unnamed children.
        self._open = [(self.root, self.root, Counter())]
        self._open_tags: Counter = Counter()
        self._texts: list[str] = []
        self._linked, self._in_link = 0, False

        offset = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[offset : match.start()])
            offset = match.end()
            if match[2]:
                self._end(match[3].lower())
            elif match[3]:
                self._start(match[3].lower(), match[4])
        self._add_text(markup[offset:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._texts.append(_decode_entities(text))
            self._linked += self._in_link * len(self._texts[-1])

    def _end_block(self) -> None:
        if not self._texts:
            return
        text = " ".join("".join(self._texts).split())
        if text:
            element, slot, _ = self._open[-1]
            prose = max(len(text) - self._linked, 0)
            self.blocks.append(
                Block(_hash_path(element, f" {text}"), element, slot, text, prose)
            )
            slot.chars += len(text)
            slot.prose += prose
        self._texts, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        raw_names = " ".join(
            attributes[key] for key in _NAMING_ATTRIBUTES if key in attributes
        )
        # Inside <pre>, names are only used for syntax highlighting.
        names = (
            []
            if self._open_tags["pre"]
            else list(filter(None, _NAME_WORD_PATTERN.findall(raw_names)))
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint([tag, *map(str.lower, names)])
            or "hidden" in attributes
            or "display:none" in attributes.get("style", "").replace(" ", "")
        )
        self._in_link |= tag == "a" and "href" in attributes
        if tag in _INLINE_TAGS and not is_boilerplate:
            return
        self._end_block()
        if tag in ("br", "hr") or raw_attributes.endswith("/"):
            return
        while tag not in _INLINE_TAGS and self._open[-1][0].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()

        parent, slot, unnamed_counts = self._open[-1]
        segment = " ".join([tag, *names])
        # Unnamed containers can only be distinguished by their position among siblings.
        if segment in ("div", "td"):
            unnamed_counts[tag] += 1
            segment += str(unnamed_counts[tag])
        token = _hash_path(parent, segment + "!" * is_boilerplate)
        element = self.elements.setdefault(
            token, Element(token, parent, tag, is_boilerplate)
        )
        element.count += 1
        self._open.append(
            (element, slot if tag in _PARAGRAPH_TAGS else element, Counter())
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in _INLINE_TAGS or self._open_tags[tag]:
            self._end_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag = self._open.pop()[0].tag
        self._open_tags[tag] -= 1
        return tag


def hash_layout(page: Page) -> int:
    """Hash the host and the page's layout, defined by the containers that enclose its text.

    Boilerplate elements and anything inside an article, paragraph or list are excluded.
    """
    boilerplate = _find_boilerplate(page)
    content_tokens = {
        block.slot.token
        for block in page.blocks
        if block.element.token not in boilerplate
    }
    for element in reversed(page.elements.values()):
        if element.parent and element.token in content_tokens:
            content_tokens.add(element.parent.token)

    containers = {page.root.token}
    for token, element in page.elements.items():
        parent = element.parent
        is_container = not (element.tag in _PARAGRAPH_TAGS or element.tag in _LIST_TAGS)
        is_outer = parent and parent.token in containers and parent.tag != "article"
        if is_outer and is_container and token in content_tokens:
            containers.add(token)
    return _hash_path(page.root, str(sorted(containers)))


def extract_page_text(
    page: Page, template: Template, fallback: Template | None = None
) -> str:
    """Extract the text of the page's main content region.

    Template tokens are either static text, which is removed, or elements with their average
    ``chars`` and ``prose``. The averages identify even a short article next to a long ad. Elements
    not in the template are measured on this page alone. So are all elements if the template and
    then the ``fallback`` would both remove all text, as on a site with a single article.
    """
    boilerplate = _find_boilerplate(page)
    sizes = {
        token: list(
            template.get(token) or (node.chars / node.count, node.prose / node.count)
        )
        for token, node in page.elements.items()
    }
    content_blocks = []
    for block in page.blocks:
        if block.token in template or block.element.token in boilerplate:
            sizes[block.slot.token][1] -= block.prose / block.slot.count
        else:
            content_blocks.append(block)
    if template and not content_blocks:
        return extract_page_text(page, fallback or {})

    region = _find_main_region(
        page, {block.slot.token: sizes[block.slot.token][1] for block in content_blocks}
    )
    region_tokens = {region.token}
    for element in page.elements.values():
        chars, prose = sizes[element.token]
        check_density = element.token in template or region.tag != "article"
        is_menu = check_density and prose < 0.2 * chars
        if element.parent and element.parent.token in region_tokens and not is_menu:
            region_tokens.add(element.token)
    main_blocks = [
        block for block in content_blocks if block.slot.token in region_tokens
    ]
    if main_blocks and all(block.element.tag != "h1" for block in main_blocks):
        preceding_blocks = content_blocks[: content_blocks.index(main_blocks[0])]
        main_blocks[:0] = [
            block
            for block in preceding_blocks
            if block.element.tag == "h1" and block.prose
        ][-1:]
    return " ".join(block.text for block in main_blocks)


def _find_main_region(page: Page, prose_by_token: Mapping[int, float]) -> Element:
    """Descend while one child has most of the prose, stopping at an article or before a list."""
    direct_prose = Counter(
        {token: max(length, 0.1) for token, length in prose_by_token.items()}
    )
    subtree_prose = direct_prose.copy()
    largest_child = {}
    for element in reversed(page.elements.values()):
        if parent := element.parent:
            subtree_prose[parent.token] += subtree_prose[element.token]
            current_largest = largest_child.setdefault(parent.token, element)
            if subtree_prose[element.token] >= subtree_prose[current_largest.token]:
                largest_child[parent.token] = element

    region = page.root
    while region.tag != "article" and (child := largest_child.get(region.token)):
        total = subtree_prose[region.token]
        is_content_tag = child.tag in ("main", "article")
        is_dominant = (
            subtree_prose[child.token] >= 2 / 3 * total
            and direct_prose[region.token] < total / 10
        )
        if (
            child.tag in _LIST_TAGS
            or not subtree_prose[child.token]
            or not (is_content_tag or is_dominant)
        ):
            break
        region = child
    return region


def _find_boilerplate(page: Page) -> set[int]:
    """Return the tokens of elements marked as boilerplate and of their descendants.

    An element that wraps ``<main>``, or a headline and most of the text, is exempt regardless of
    its name, as is a form that wraps most of the text.
    """
    subtree_chars = Counter()
    main_ancestors = set()
    headline_ancestors = set()
    for element in reversed(page.elements.values()):
        subtree_chars[element.token] += element.chars
        if parent := element.parent:
            subtree_chars[parent.token] += subtree_chars[element.token]
            for tag, ancestors in (
                ("main", main_ancestors),
                ("h1", headline_ancestors),
            ):
                if element.tag == tag or element.token in ancestors:
                    ancestors.add(parent.token)

    boilerplate: set[int] = set()
    for token, element in page.elements.items():
        if parent := element.parent:
            is_large = 2 * subtree_chars[token] > subtree_chars[page.root.token]
            has_main_headline = token in headline_ancestors and (
                is_large or parent.tag == "article"
            )
            is_wrapper = (
                token in main_ancestors
                or has_main_headline
                or (element.tag == "form" and is_large)
            )
            if parent.token in boilerplate or (element.is_furniture and not is_wrapper):
                boilerplate.add(token)
    return boilerplate


def _hash_path(parent: Element, segment: str) -> int:
    return xxhash.xxh3_64_intdigest(segment.encode(), parent.token % (1 << 64)) - (
        1 << 63
    )


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits, so truncate; code points have fewer than eight.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
