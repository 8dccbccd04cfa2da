"""Parse possibly malformed HTML into flat lists of elements and text nodes.

Parsing runs in linear time without recursion, so no page can stall a task or overflow the stack.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML elements that delimit a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
# Void elements, and elements whose tags do not affect which container text belongs to.
_NO_PUSH_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes, innermost first. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
          (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Numeric references this long are not valid code points and can exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#0*+\d{8,};?|(&#)0+(?=\d)")


@dataclass(slots=True)
class Element:
    """An HTML element with the indices of its parent and nearest block (itself or an ancestor)."""

    tag: str
    attributes: str
    parent: int
    block: int


@dataclass(slots=True)
class Text:
    """A decoded text node directly inside an element. Nodes with the same `line` form one block."""

    value: str
    element: int
    line: int
    linked: bool


def parse(html: str) -> tuple[list[Element], list[Text]]:
    """Parse HTML into elements and text nodes in document order.

    Element 0 is the root, and parents precede their children. Comments and the contents of script,
    style and similar elements are skipped.
    """
    elements = [Element("body", "", 0, 0)]
    text_nodes = []
    stack, open_tags, line = [0], Counter(), 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = elements[stack.pop()].tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def get_current_block_tag() -> str:
        return elements[elements[stack[-1]].block].tag

    parts = [None] * 4 + _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    for slash, name, attributes, text in zip(*(parts[i::5] for i in range(1, 5))):
        if name:
            tag = name.lower()
            is_block = tag in BLOCK_TAGS
            line += is_block
            if slash:
                close_tag(tag)
            elif tag not in _NO_PUSH_TAGS and (
                is_block or tag == "a" or attributes[-1:] != "/"
            ):
                for implied_tag in (
                    ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ()
                ):
                    if get_current_block_tag() == implied_tag:
                        close_tag(implied_tag)
                block = len(elements) if is_block else elements[stack[-1]].block
                elements.append(Element(tag, attributes, stack[-1], block))
                stack.append(len(elements) - 1)
                open_tags[tag] += 1
        if text:
            text_nodes.append(
                Text(_decode_entities(text), stack[-1], line, open_tags["a"] > 0)
            )
    return elements, text_nodes


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(lambda match: match[1] or "&#xFFFD;", text)
    return unescape(text)
