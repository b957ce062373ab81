"""A lenient HTML parser that builds an element tree despite missing or misplaced tags."""

import re
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

# Deeper elements become siblings, as in browsers, which bounds the work per tag.
MAX_DEPTH = 128

# Groups of elements that the HTML standard's parser treats alike.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("thead", "tbody", "tfoot"))
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li listing main menu nav ol p plaintext pre search "
    "section summary table ul xmp".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_SCOPE = frozenset(("table", "template"))
_DEFAULT_SCOPE = CELL_TAGS | _TABLE_SCOPE | {"applet", "caption", "marquee", "object"}
_INLINE_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS
_ITEM_SCOPE = _INLINE_SCOPE - {"address", "div", "p"}

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, _ITEM_SCOPE),
    "a": ({"a"}, _INLINE_SCOPE),
    "button": ({"button"}, _DEFAULT_SCOPE),
    "option": ({"option"}, _INLINE_SCOPE),
    "optgroup": ({"option", "optgroup"}, _INLINE_SCOPE),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _INLINE_SCOPE | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (_TABLE_PART_TAGS, _TABLE_SCOPE)
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Numeric character references too long for any code point, which Python may refuse to parse.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """An HTML element with its tag, attributes and children (elements and text nodes)."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"]


def parse_html(html: str) -> Element:
    """Parse a page and return its body. Accepts any input; html, head and body tags are implied."""
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    html = html.replace("\0", "").removeprefix("\ufeff")
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.add(_decode_entities(html[pos : markup.start()]))
        pos, (is_end, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in ("listing", "pre", "textarea") and not is_end:
            pos += html.startswith("\n", pos)
        if is_end:
            builder.end(tag)
        elif tag and builder.start(tag, attributes) and tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            text = html[pos : end_match and end_match.start()]
            builder.add(
                _decode_entities(text) if tag in ("textarea", "title") else text
            )
            pos += len(text)
    builder.add(_decode_entities(html[pos:]))
    return builder.open[0]


class _TreeBuilder:
    """Builds the element tree using a stack of open elements."""

    def __init__(self):
        self.open = [Element("body", {}, [])]

    def add(self, node: Element | str) -> None:
        """Append a node. Table content outside cells goes before the table (foster parenting)."""
        parent = self.open[-1]
        if (
            parent.tag not in _TABLE_STRUCTURE_TAGS
            or getattr(node, "tag", None) in _TABLE_PART_TAGS
        ):
            parent.children.append(node)
        elif not isinstance(node, str) or node.strip():
            self.open[self._find({"table"}, ()) - 1].children.insert(-1, node)

    def start(self, tag: str, raw_attributes: str) -> bool:
        """Handle a start tag and return whether its element remains open."""
        matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        if tag in ("html", "head", "body"):
            self.open[0].attributes.update(attributes)
            return False
        if tag in _TABLE_PART_TAGS and not self._find({"table"}, _TABLE_SCOPE):
            return False
        if tag in BLOCK_TAGS:
            self._close({"p"}, _DEFAULT_SCOPE)
        if tag == "table":
            self._close({"table"}, _DEFAULT_SCOPE)
        while tag in _IMPLIED_END_TAG_RULES and self._close(
            *_IMPLIED_END_TAG_RULES[tag]
        ):
            pass
        if tag in _TABLE_PART_TAGS:
            del self.open[self._find(_TABLE_STRUCTURE_TAGS, ()) + 1 :]
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start("tr", "")
        else:
            del self.open[MAX_DEPTH:]
        element = Element(tag, attributes, [])
        self.add(element)
        self.open.append(element)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and self._find({"math", "svg"}, ())
        ):
            self.open.pop()
        return self.open[-1] is element

    def end(self, tag: str) -> None:
        """Handle an end tag. Tags with no match in scope are ignored, except for p and br."""
        if tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "template":
            self._close({tag}, ())
        elif tag in BLOCK_TAGS or tag == "br":
            was_open = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _DEFAULT_SCOPE
            )
            if not was_open and tag in ("p", "br"):
                self.add(Element(tag, {}, []))
        elif not self._close({tag}, _INLINE_SCOPE) and (
            depth := self._find({tag}, _DEFAULT_SCOPE)
        ):
            # Misnested tags: close the inline element, then reopen the blocks still open inside it.
            blocks = [
                element for element in self.open[depth:] if element.tag in BLOCK_TAGS
            ]
            del self.open[depth:]
            for block in blocks:
                self.add(reopened := Element(block.tag, block.attributes, []))
                self.open.append(reopened)

    def _find(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the innermost open element in scope that matches `tags`, or 0."""
        for depth in range(len(self.open) - 1, 0, -1):
            if (tag := self.open[depth].tag) in tags:
                return depth
            if tag in scope:
                break
        return 0

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        if depth := self._find(tags, scope):
            del self.open[depth:]
        return depth > 0


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )
