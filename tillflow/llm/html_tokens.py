"""Parse a possibly malformed HTML page into block elements and text blocks.

Both are tokens for template induction. A token's ``role`` is a hash of its path from the root,
including class names and ids, and distinguishes identical tags or texts at different locations.
"""

import re
from dataclasses import dataclass, field
from html import unescape

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())

_BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure
        footer header hgroup legend li menu nav ol p pre search summary tfoot th thead ul""".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROLS = frozenset("button label".split())

# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "tbody": {"p", "td", "th", "tr", "thead", "tbody"},
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement adsbygoogle alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|select|noscript|iframe|template|svg)(?![\w-])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``is_furniture`` means its own tag or attributes mark it as boilerplate."""

    tag: str
    role: int
    parent: "Element | None"
    is_furniture: bool = False
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True, eq=False)
class TextBlock:
    """The text between two block boundaries, with entities decoded and whitespace collapsed."""

    text: str
    role: int
    parent: Element
    link_chars: int


def _hash_role(name: str, parent: Element) -> int:
    return xxhash.xxh3_64_intdigest(name.encode(), parent.role) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the class, id and role names without digits, and a boilerplate-or-hidden flag."""
    names, is_hidden = [], False
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            names += map(str.lower, _NAME.findall(value))
        elif key == "hidden" or key == "style" and _NOT_DISPLAYED.search(value):
            is_hidden = True
    return " ".join(names), is_hidden or not _BOILERPLATE_NAMES.isdisjoint(names)


class Page:
    """A parsed page with ``tokens`` in document order, starting with ``root`` (the body)."""

    def __init__(self, html: str) -> None:
        self.root = self._element = Element("body", 0, None)
        self.tokens: list[Element | TextBlock] = [self.root]
        self._open_counts = dict.fromkeys(_BLOCKS, 0)
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted = []
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(_unescape_html(text))
            self._link_chars += len(self._pieces[-1]) if self._in_link else 0

    def _end_block(self) -> None:
        self._muted = []
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                role = _hash_role(f">{text}", self._element)
                link_chars = min(self._link_chars, len(text))
                self.tokens.append(TextBlock(text, role, self._element, link_chars))
            self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        closed, self._element = self._element, self._element.parent
        self._open_counts[closed.tag] -= 1
        return closed.tag

    def _start(self, tag: str, attributes: str) -> None:
        names, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag in _BLOCKS:
            self._end_block()
            while self._element.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",)):
                self._close()
            self._open(tag, names, is_boilerplate or tag in _BOILERPLATE_TAGS)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in _VOID and tag not in ("html", "body"):
            self._in_link |= tag == "a"
            if is_boilerplate or tag in _CONTROLS or self._muted[-1:] == [tag]:
                self._muted.append(tag)

    def _open(self, tag: str, names: str, is_boilerplate: bool) -> None:
        parent = self._element
        if not names and tag in ("div", "tr", "td"):
            # Distinguish unnamed layout containers by their previous sibling.
            prev_sibling = parent.children[-1] if parent.children else None
            names = (
                str(prev_sibling.role)
                if prev_sibling and prev_sibling.tag == tag
                else ""
            )
        self._element = Element(
            tag, _hash_role(f"{tag} {names}", parent), parent, is_boilerplate
        )
        parent.children.append(self._element)
        self.tokens.append(self._element)
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            self._in_link = False
            if self._open_counts[tag]:
                while self._close() != tag:
                    pass
        else:
            self._in_link &= tag != "a"
            if self._muted[-1:] == [tag]:
                self._muted.pop()


_OVERLONG_REFERENCE = re.compile(r"&#\d{1000,};?")


def _unescape_html(text: str) -> str:
    """Decode HTML entities, replacing overlong numeric references first.

    Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
    """
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
