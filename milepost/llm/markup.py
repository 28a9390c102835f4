"""Tokenize HTML into tags and text nodes, each annotated with structural features."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tag names, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style template textarea title".split()
)
IGNORED_TAGS = set("audio button canvas datalist object select svg video".split())
PARAGRAPH_TAGS = set(
    "blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = BOILERPLATE_TAGS | set(
    "address article body center details div dl fieldset figure head hgroup hr html legend main ol"
    " section summary table tbody td tfoot th thead tr ul".split()
)
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog foot footer header login"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply share sharing sidebar signup social sponsor sponsored subscribe topbar"
    " widget".split()
)

_TAG_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# A class such as "has-sidebar" describes the element's surroundings, not the element itself.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?:has|no|with|category|tag)[-_]\S*")
_NUMERIC_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Token(NamedTuple):
    """A tag (with empty ``text``) or the decoded text between two tags.

    ``kind`` is ``words`` or ``link`` for text. For a tag it is ``inline``, ``paragraph``,
    ``layout``, or ``frame`` if the element contains a title and most of the page's text. ``zone``
    is ``furniture`` inside boilerplate such as menus and adverts, and ``body`` otherwise.
    ``place`` is ``inside`` or ``outside`` relative to the page's article element, or
    ``undeclared`` if the page has none.
    """

    place: str
    zone: str
    kind: str
    element: str
    text: str


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    parent: "_Element | None" = None
    classes: tuple[str, ...] = ()
    is_hidden: bool = False
    in_link: bool = False
    n_chars: int = 0
    has_title: bool = False
    has_main: bool = False
    is_frame: bool = False
    in_furniture: bool = False
    in_article: bool = False
    # The element's classes, falling back to those of the nearest ancestor that has any.
    context: str = ""


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page with a single-pass parser that tolerates malformed HTML."""
    elements, raw_tokens = _parse(page)
    article = _mark_zones(elements)
    return [
        Token(
            "inside" if element.in_article else "outside" if article else "undeclared",
            "furniture" if element.in_furniture else "body",
            "frame" if kind == "layout" and element.is_frame else kind,
            f"{name} {element.context}",
            text,
        )
        for element, kind, name, text in raw_tokens
    ]


def _parse(page: str) -> tuple[list[_Element], list[tuple[_Element, str, str, str]]]:
    """Return all elements, parents first, and ``(element, kind, name, text)`` per visible token."""
    elements, raw_tokens, open_counts = [current := _Element("")], [], Counter()

    def emit_tag(element: _Element, name: str, slash: str = "") -> None:
        if not element.is_hidden:
            raw_tokens.append((element, _classify_tag(name), slash + name, ""))

    def close_element(name: str) -> None:
        """Close the innermost element with this name, along with any unclosed descendants."""
        nonlocal current
        closed_name = None
        while closed_name != name:
            emit_tag(current, closed_name := current.name, "/")
            open_counts[closed_name] -= 1
            current = current.parent

    position = 0
    while position < len(page):
        tag = _TAG_PATTERN.search(page, position)
        if (
            text := page[position : tag.start() if tag else None]
        ) and not current.is_hidden:
            raw_tokens.append(
                (
                    current,
                    "link" if current.in_link else "words",
                    current.name,
                    _decode_entities(text),
                )
            )
            current.n_chars += len(text.strip())
        position = tag.end() if tag else len(page)
        if not tag or not tag[2]:
            continue
        slash, name, attributes = tag[1], tag[2].lower(), tag[3]
        if slash and open_counts[name]:
            close_element(name)
        elif slash:
            emit_tag(current, name, slash)
        elif name in RAW_TEXT_TAGS:
            end_pattern = re.compile(
                rf"</{name}(?:[\s/][^>]*)?(?:>|\Z)|\Z", re.IGNORECASE
            )
            position = (
                position
                if attributes.endswith("/")
                else end_pattern.search(page, position).end()
            )
        else:
            if open_counts["p"] and _classify_tag(name) != "inline" and name != "br":
                close_element("p")
            if current.name == name and name in ("a", "dd", "dt", "li", "td", "th"):
                close_element(name)
            elements.append(element := _create_element(name, attributes, current))
            emit_tag(element, name)
            if name not in VOID_TAGS and not (
                name in IGNORED_TAGS and attributes.endswith("/")
            ):
                current = element
                open_counts[name] += 1
    return elements, raw_tokens


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating numeric references to stay under Python's digit limit."""
    return (
        html.unescape(_NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _classify_tag(name: str) -> str:
    return (
        "paragraph"
        if name in PARAGRAPH_TAGS
        else "layout" if name in LAYOUT_TAGS else "inline"
    )


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    matches = _ATTRIBUTE_PATTERN.findall(attributes.lower())
    values = {key: "".join(value_groups) for key, *value_groups in matches}
    classes = ()
    if values and _classify_tag(name) != "inline":
        labels = " ".join(
            values.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        filtered_labels = " ".join(
            label for label in labels if not _DESCRIPTIVE_CLASS_PATTERN.match(label)
        )
        classes = tuple(re.findall("[a-z]+", filtered_labels))
    is_invisible = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return _Element(
        name,
        parent,
        classes,
        is_hidden=parent.is_hidden or is_invisible or name in IGNORED_TAGS,
        in_link=parent.in_link or (name == "a" and "href" in values),
        has_title=name == "h1",
        has_main=name == "main"
        or values.get("role") == "main"
        or "articlebody" in classes,
        context=" ".join(classes[:4])[:80] or parent.context,
    )


def _mark_zones(elements: list[_Element]) -> _Element | None:
    """Flag boilerplate and article elements in place, and return the main article, if any."""
    root, *descendants = elements
    main_elements = [element for element in descendants if element.has_main]
    for element in reversed(descendants):
        element.parent.n_chars += element.n_chars
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main

    def is_boilerplate(element: _Element) -> bool:
        if element.name not in BOILERPLATE_TAGS and BOILERPLATE_KEYWORDS.isdisjoint(
            element.classes
        ):
            return False
        return not (
            element.is_frame or element.has_main or element.name in ("html", "body")
        )

    for element in descendants:
        element.is_frame = element.has_title and 2 * element.n_chars > root.n_chars
        element.in_furniture = element.parent.in_furniture or is_boilerplate(element)
    articles = [
        el for el in descendants if el.name == "article" and not el.in_furniture
    ]
    article = max(
        articles or main_elements,
        key=lambda el: (el.has_title, el.n_chars),
        default=None,
    )

    for element in descendants:
        parent = element.parent
        element.in_article = parent.in_article or element is article
        if parent.in_article:
            # Keep the article's header, which holds its title. Treat nested articles as comments.
            is_aside = is_boilerplate(element) or element.name == "article"
            element.in_furniture = parent.in_furniture or (
                is_aside and not element.has_title
            )
    return article
