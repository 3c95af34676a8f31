"""Lenient HTML parser that turns any string into a tree of block-level elements and text blocks."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache

import xxhash


class Role(IntEnum):
    """An element's role, inferred from its own markup."""

    PROSE = 0  # a heading, or a paragraph, list or table without a class
    STYLED_PROSE = 1  # a paragraph or list with a class
    TITLE = 2
    BOX = 3  # a container of unknown purpose
    MAIN = 4
    ARTICLE = 5
    SUSPECT = 6  # named like boilerplate, but could be a wrapper around the whole page
    FURNITURE = 7


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by layout and parsing behavior.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption th details summary hgroup"
)
_BOILERPLATE_TAGS = _name_set("nav aside header footer dialog menu search")
_CONTAINER_TAGS = _name_set(
    "div section center fieldset table thead tbody tfoot tr td main article form"
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"hr"}
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "script style title textarea noscript iframe noembed noframes"
)
_IGNORED_TAGS = _name_set(
    "template svg button select datalist object video audio canvas"
)
_IMPLIED_TAGS = _name_set("html head body")

# Maps a start tag to the open elements that it implicitly closes, in addition to <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# ARIA roles and common class and id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form"
)
_ADVERT_WORDS = _name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner"
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _name_set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead footer"
    " sidebar aside widget related share sharing social newsletter subscribe signup login"
    " notice cookie cookies consent popup modal copyright comment comments reply replies disqus"
)
# Headings that commonly start comment and related-content sections.
_BOILERPLATE_HEADING_RE = re.compile(
    r"""\s*+<h[2-6][^<>]*+>[\s\d]*+
        (?: (?:readers?\s)?comments? | kommentare? | commentaires? | comentarios?
          | leave\sa\s(?:reply|comment) | related\s(?:articles|posts|stories) | read\snext )
        [\s\d():]*+</h""",
    re.IGNORECASE | re.VERBOSE,
)

_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?:[!?]|/(?![a-zA-Z]))[^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Page-specific numbers and classes that aren't part of the template, e.g. "post-1234 tag-sport".
_SERIAL_IN_CLASS = re.compile("[0-9]{3,}")
_SERIAL_IN_ID = re.compile("[-_][0-9]+|[0-9]{2,}")
_STATE_CLASS_RE = re.compile(
    "(?:has|no|is|tag|category)[-_]|(?:.*[-_])?with(?:out)?[-_]"
)
_PAGE_HEADER_RE = re.compile("(?:(?:site|page|top|main)[-_]?)?header", re.IGNORECASE)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REFERENCE_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")


@lru_cache(maxsize=512)
def _classify_element(tag: str, attributes: str) -> tuple[str, Role, bool]:
    """Return an element's site tree label, its role, and whether it is a visible header."""
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    classes = _SERIAL_IN_CLASS.sub("", attr_values.get("class", ""))
    # Ignore heading ids, which usually just repeat the heading text, e.g. "related-work".
    element_id = (
        "" if tag in _HEADING_TAGS else _SERIAL_IN_ID.sub("", attr_values.get("id", ""))
    )
    names = sorted(f"{classes} {element_id}".split())
    template_names = " ".join(name for name in names if not _STATE_CLASS_RE.match(name))
    words = map(str.lower, _NAME_WORD_RE.findall(template_names))
    aria_role = attr_values.get("role", "").lower()
    is_header = tag == "header" or any(map(_PAGE_HEADER_RE.fullmatch, names))
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE_RE.search(
        attr_values.get("style", "")
    )
    if (
        is_hidden
        or is_header
        or tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
    ):
        role = Role.FURNITURE
    elif tag == "form" or _BOILERPLATE_WORDS.intersection(words):
        role = Role.SUSPECT
    elif "main" in (tag, aria_role) or "article" in (tag, aria_role):
        role = Role.ARTICLE if "article" in (tag, aria_role) else Role.MAIN
    elif tag in _HEADING_TAGS:
        role = Role.TITLE if tag == "h1" else Role.PROSE
    elif tag in _PROSE_TAGS:
        role = Role.STYLED_PROSE if attr_values.get("class") else Role.PROSE
    else:
        role = Role.BOX
    return f"{tag} {template_names}".strip(), role, is_header and not is_hidden


@lru_cache(maxsize=512)
def _is_ignored_inline(tag: str, attributes: str) -> bool:
    """Return whether an inline element is hidden, boilerplate or an ad.

    Sponsored links are kept because they are part of the surrounding sentence.
    """
    label, role, is_header = _classify_element(tag, attributes)
    is_advert = tag != "a" and _ADVERT_WORDS.intersection(
        map(str.lower, _NAME_WORD_RE.findall(label))
    )
    return bool(is_advert) or (role == Role.FURNITURE and not is_header)


@dataclass(slots=True)
class Node:
    """A page's elements at one path in the site tree. `style` lists their children's labels."""

    key: int
    parent: int
    role: Role
    in_article: bool = False
    style: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with an approximate count of link characters."""

    node: int
    text: str
    link_chars: int


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: int
    block_depth: int
    unread: bool = False
    in_link: bool = False
    seen: Counter | None = None


class Page:
    """A parsed page, with `nodes` ordered parents first and `blocks` in document order.

    A node's key is stable across the pages of a site. Siblings with the same label, such as the
    paragraphs of an article, share a node. `div` and `td` elements without a class or id can only
    be distinguished by position, so their position is part of the key.
    """

    def __init__(self, site: str, markup: str):
        self.nodes = [Node(xxhash.xxh3_64_intdigest(site.encode()) >> 1, -1, Role.BOX)]
        self.blocks: list[Block] = []
        self._numbers: dict[tuple[int, str, Role], int] = {}
        self._stack = [_OpenElement("", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

        position = 0
        while match := _MARKUP_RE.search(markup, position):
            if position < match.start():
                self._text(markup[position : match.start()])
            position, (closing, tag, attributes) = match.end(), match.groups()
            if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            if closing:
                self._close(tag)
            elif tag not in _RAW_TEXT_TAGS:
                has_boilerplate_heading = tag in _CONTAINER_TAGS and bool(
                    _BOILERPLATE_HEADING_RE.match(markup, position)
                )
                self._open(tag, attributes, has_boilerplate_heading)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
        self._text(markup[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        if not self._stack[-1].unread:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REFERENCE_RE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._link_chars += self._stack[-1].in_link and len(text)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(self._stack[-1].node, text, link_chars))
            self._pieces, self._link_chars = [], 0

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _push(self, element: _OpenElement) -> None:
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element. A misplaced inline end tag never closes a block."""
        top, depths = self._stack[-1], self._depths[tag]
        if not depths:
            if tag == "p" and not top.unread:
                self._end_block()
        elif tag in _BLOCK_TAGS or tag in _IGNORED_TAGS or depths[-1] > top.block_depth:
            if tag in _BLOCK_TAGS and not self._stack[depths[-1]].unread:
                self._end_block()
            self._pop_to(depths[-1])

    def _open(self, tag: str, attributes: str, has_boilerplate_heading: bool) -> None:
        """Open an element. A leading boilerplate heading marks a generic container as `SUSPECT`."""
        top = self._stack[-1]
        if tag in _BLOCK_TAGS and not top.unread:
            self._open_block(tag, attributes, has_boilerplate_heading)
        elif tag == "br":
            self._text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _IGNORED_TAGS and attributes.endswith("/")
        ):
            is_ignored = (
                top.unread
                or tag in _IGNORED_TAGS
                or _is_ignored_inline(tag, attributes)
            )
            self._push(
                _OpenElement(
                    tag,
                    top.node,
                    top.block_depth,
                    is_ignored,
                    top.in_link or tag == "a",
                )
            )

    def _open_block(
        self, tag: str, attributes: str, has_boilerplate_heading: bool
    ) -> None:
        self._end_block()
        enclosing_block = self._stack[self._stack[-1].block_depth]
        while (
            enclosing_block.tag == "p"
            or enclosing_block.tag in _IMPLICIT_CLOSE_RULES.get(tag, ())
        ):
            self._pop_to(enclosing_block.block_depth)
            enclosing_block = self._stack[self._stack[-1].block_depth]
        if tag in _VOID_TAGS:
            return
        parent = self.nodes[enclosing_block.node]
        label, role, is_header = _classify_element(tag, attributes)
        if is_header and parent.in_article:
            role = Role.BOX
        elif has_boilerplate_heading and role == Role.BOX:
            role = Role.SUSPECT
        parent.style.append(label)
        if label in ("div", "td"):
            enclosing_block.seen = enclosing_block.seen or Counter()
            enclosing_block.seen[label] += 1
            label = f"{label}:{enclosing_block.seen[label]}"
        node_index = self._numbers.setdefault(
            (enclosing_block.node, label, role), len(self.nodes)
        )
        if node_index == len(self.nodes):
            key = (
                xxhash.xxh3_64_intdigest(f"{label} {role:d}".encode(), parent.key) >> 1
            )
            in_article = parent.in_article or role in (Role.MAIN, Role.ARTICLE)
            self.nodes.append(Node(key, enclosing_block.node, role, in_article))
        self._push(
            _OpenElement(
                tag, node_index, len(self._stack), in_link=self._stack[-1].in_link
            )
        )
