"""Extract the visible text of an HTML page as lines, each classified by its enclosing markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line kinds: boilerplate (page chrome), unmarked text, or body text of an explicitly marked article.
CHROME, UNMARKED, PROSE = range(3)

# HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_ELEMENTS = frozenset("script style title textarea noscript iframe".split())
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_BLOCKS = _HEADINGS | frozenset(
    "p li dt dd blockquote pre td th caption figcaption".split()
)
_BOILERPLATE_BLOCKS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_ELEMENTS = _BOILERPLATE_BLOCKS | frozenset(
    "button select template svg canvas audio video object".split()
)
_CONTAINERS = frozenset(
    "html body main article section header hgroup div center address details summary fieldset figure "
    "ul ol dl table thead tbody tfoot tr hr".split()
)
_BLOCKS = _PROSE_BLOCKS | _BOILERPLATE_BLOCKS | _CONTAINERS
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# ARIA roles and class or id keywords that commonly indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu dialog alertdialog".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination masthead footer sidebar related share social newsletter subscribe cookie cookies "
    "consent notice popup modal comment comments replies".split()
)
# Modifier classes such as "has-sidebar" or "tag-ads" describe the content and do not indicate boilerplate.
_MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_TAG_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_ELEMENTS
}


class Page(NamedTuple):
    headline: str
    lines: list[str]
    kinds: list[int]


class _Element(NamedTuple):
    name: str
    block: str
    in_chrome: bool
    in_article: bool


def _open_element(parent: _Element, name: str, attribute_text: str) -> _Element:
    attributes = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    is_article = name in ("article", "main") or attributes.get("role") in (
        "article",
        "main",
    )
    is_boilerplate = name in _BOILERPLATE_ELEMENTS
    keywords = {name} & {"header"}
    if attributes and name not in ("html", "body"):
        # Ignore heading ids: they are generated from the heading text and don't indicate the element's purpose.
        labels = f"{attributes.get('class', '')} {'' if name in _HEADINGS else attributes.get('id', '')}".split()
        keywords.update(
            *(
                re.findall("[a-z]+", label)
                for label in labels
                if not label.startswith(_MODIFIER_CLASS_PREFIXES)
            )
        )
        is_boilerplate |= attributes.get(
            "role"
        ) in _BOILERPLATE_ROLES or not keywords.isdisjoint(_BOILERPLATE_NAMES)
        is_boilerplate |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    in_article = parent.in_article or is_article
    # A header inside an article contains the headline, so it is not treated as boilerplate.
    in_boilerplate = (
        parent.in_chrome or is_boilerplate or ("header" in keywords and not in_article)
    )
    return _Element(
        name, name if name in _BLOCKS else parent.block, in_boilerplate, in_article
    )


def parse_page(html: str) -> Page:
    """Split HTML into lines at block elements and line breaks, in one pass that tolerates unclosed and unmatched tags.

    Character references are decoded and whitespace is collapsed. If the page declares an article containing text,
    all lines outside it are classified as ``CHROME``. The headline is the page title followed by the first
    non-boilerplate ``h1``.
    """
    stack = [_Element("", "", False, False)]
    open_counts = Counter()
    lines: list[tuple[str, _Element]] = []
    line_buffers: dict[bool, tuple[list[str], _Element]] = {}
    title, position = "", 0

    def flush_line() -> None:
        for parts, element in line_buffers.values():
            if text := " ".join("".join(parts).split()):
                lines.append((text, element))
        line_buffers.clear()

    def close_element(name: str) -> None:
        closed_name = None
        while open_counts[name] and closed_name != name:
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1

    while position < len(html):
        tag = _TAG_PATTERN.search(html, position)
        if text := html[position : tag.start() if tag else None]:
            line_buffers.setdefault(stack[-1].in_chrome, ([], stack[-1]))[0].append(
                unescape(text)
            )
        if not tag:
            break
        position, name = tag.end(), (tag[2] or "").lower()
        if name in _BLOCKS or name == "br":
            flush_line()
        if tag[1]:
            close_element(name)
        elif name in _RAW_TEXT_ELEMENTS:
            end_tag = _RAW_TEXT_END_PATTERNS[name].search(html, position)
            title = title or (
                html[position : end_tag.start()] if name == "title" else ""
            )
            position = end_tag.end()
        elif name and name not in _VOID_ELEMENTS and not tag[3].endswith("/"):
            if name in _BLOCKS and stack[-1].block == "p":
                close_element("p")
            if stack[-1].block in _IMPLIED_END_TAGS.get(name, ()):
                close_element(stack[-1].block)
            stack.append(_open_element(stack[-1], name, tag[3]))
            open_counts[name] += 1
    flush_line()

    has_article = any(
        element.in_article and not element.in_chrome for _, element in lines
    )
    heading = next(
        (
            text
            for text, element in lines
            if element.block == "h1" and not element.in_chrome
        ),
        "",
    )
    return Page(
        title + heading,
        [text for text, _ in lines],
        [_classify_element(element, has_article) for _, element in lines],
    )


def _classify_element(element: _Element, has_article: bool) -> int:
    if element.in_chrome or (has_article and not element.in_article):
        return CHROME
    return PROSE if element.in_article and element.block in _PROSE_BLOCKS else UNMARKED
