"""Parse an HTML page into layout elements and their blocks of visible text.

The parser tolerates malformed HTML as browsers do, is non-recursive, and runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td th tr ul".split()
)
_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_LINE_BREAKS = frozenset(["br", "hr"])
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe the page and not the element.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


@dataclass(eq=False)
class Element:
    """A layout element. ``prose``, ``has_headline`` and ``has_main`` cover its entire subtree."""

    tag: str
    names: str
    parent: Element | None
    in_content: bool = False
    children: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0
    furniture: bool = False
    prose: int = 0
    has_headline: bool = False
    has_main: bool = False

    @property
    def signature(self) -> str:
        """The tag with its class, id and role, stripped of digits as those are often post ids."""
        return f"{self.tag} {self.names}" if self.names else self.tag


@dataclass
class Layout:
    """A page's ``elements`` and its ``blocks`` as (element, text) pairs, both in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def parse_layout(html: str, use_markup: bool = True) -> Layout:
    """Parse ``html`` into a layout. If ``use_markup`` is set, flag boilerplate from the markup."""
    parser = _LayoutParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for closing, tag, raw_attrs, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
        if text:
            parser.add_text(text)
    parser.end_block()
    if use_markup:
        _mark_boilerplate(parser.layout.elements)
    return parser.layout


class _LayoutParser:
    def __init__(self) -> None:
        self._element = Element("body", "", None)
        self.layout = Layout([self._element], [])
        self._hidden = self._in_link = False
        self._pieces: list[str] = []
        # Open tags, each with the element and hidden state to restore when it closes.
        self._stack: list[tuple[str, Element, bool]] = []
        self._open: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if not self._hidden:
            self._pieces.append(unescape(text))
            if self._in_link:
                self._element.link_chars += sum(
                    len(word) + 1 for word in self._pieces[-1].split()
                )

    def end_block(self) -> None:
        if self._pieces and not self._hidden:
            if block := " ".join("".join(self._pieces).split()):
                self._element.blocks.append(block)
                self.layout.blocks.append((self._element, block))
            self._pieces.clear()

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _LINE_BREAKS:
            self.end_block()
        elif tag in _LAYOUT_TAGS or tag in _BLOCK_TAGS:
            self._open_block(tag, _parse_attributes(raw_attrs) if raw_attrs else {})
        elif tag == "a":
            self._in_link = "href" in raw_attrs.lower()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not raw_attrs.endswith("/")
        ):
            hidden = (
                tag in _NON_PROSE_TAGS
                or bool(raw_attrs)
                and _is_hidden(_parse_attributes(raw_attrs))
            )
            if hidden or self._open[tag]:
                self._push(tag, hidden)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._pop() != tag:
                pass

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        while self._stack and self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        self.end_block()
        self._push(tag, _is_hidden(attributes))
        if self._hidden:
            return
        parent = self._element
        names = _extract_element_names(attributes) if attributes else ""
        parent.children.append(tag + names)
        if (
            tag in _LAYOUT_TAGS
            or names
            and _has_boilerplate_word(attributes.get("class", ""))
        ):
            is_main = tag == "main" or attributes.get("role") == "main"
            in_content = parent.in_content or is_main or tag == "article"
            self._element = Element(tag, names, parent, in_content, has_main=is_main)
            self.layout.elements.append(self._element)
        self._element.has_headline |= tag == "h1"

    def _push(self, tag: str, hidden: bool) -> None:
        self._stack.append((tag, self._element, self._hidden))
        self._open[tag] += 1
        self._hidden |= hidden

    def _pop(self) -> str:
        tag, parent, was_hidden = self._stack.pop()
        if tag in _LAYOUT_TAGS or tag in _BLOCK_TAGS:
            self.end_block()
            self._in_link = False
        self._open[tag] -= 1
        self._element, self._hidden = parent, was_hidden
        return tag


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name: "".join(values) for name, *values in _ATTRIBUTE.findall(raw_attrs.lower())
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


def _extract_element_names(attributes: dict[str, str]) -> str:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return " ".join(re.sub("[0-9]+", "", names).split())


def _has_boilerplate_word(names: str, exempt: str = "") -> bool:
    labels = " ".join(
        name for name in names.split() if not name.startswith(_DESCRIPTIVE_PREFIXES)
    )
    return bool(
        _BOILERPLATE_WORDS.intersection(re.findall("[a-z]+", labels)) - {exempt}
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    """Flag labelled boilerplate, link lists, and anything outside explicitly marked content."""
    root, descendants = elements[0], elements[1:]
    prose_chars = {
        elem: max(sum(map(len, elem.blocks)) - elem.link_chars, 0) for elem in elements
    }
    for element in reversed(elements):
        element.prose += prose_chars[element]
        if parent := element.parent:
            parent.prose += element.prose
            parent.has_headline |= element.has_headline
            parent.has_main |= element.has_main
    for element in descendants:
        # Some sites wrap the whole page in a form, or name the wrapper after its sidebar.
        wraps_page = (
            element.has_main or element.has_headline and 2 * element.prose > root.prose
        )
        element.furniture = (
            element.parent.furniture
            or _is_labelled_boilerplate(element)
            and not wraps_page
        )

    candidates = [element for element in elements if not element.furniture]
    content = [element for element in candidates if element.in_content]
    has_marked_content = content and (
        any(element.has_headline or element.has_main for element in content)
        or 3 * sum(map(prose_chars.get, content))
        >= sum(map(prose_chars.get, candidates))
    )
    for element in candidates:
        is_link_dense = element.link_chars > 2 * prose_chars[element]
        element.furniture = not element.in_content and bool(
            has_marked_content or is_link_dense
        )


def _is_labelled_boilerplate(element: Element) -> bool:
    # Exempt headers inside an article, since they contain its title.
    exempt = "header" if element.parent.in_content else ""
    if element.tag in _BOILERPLATE_TAGS and element.tag != exempt:
        return True
    return bool(element.names) and _has_boilerplate_word(element.names, exempt)
