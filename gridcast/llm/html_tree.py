"""Parse HTML into an element tree the way browsers do, inferring omitted tags."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main menu nav ol p pre search section "
    "summary table ul xmp".split()
)
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
_TABLE_STRUCTURE = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | CELLS | {"tr", "caption"}
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN = frozenset({"math", "svg"})
_SCOPE = CELLS | {"button", "caption", "object", "table", "template"}
_ITEM_SCOPE = _SCOPE | BLOCKS - {"address", "div", "p"}
_TABLE_SCOPE = frozenset({"table", "template"})

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "li": ({"li"}, _ITEM_SCOPE),
    "option": ({"option"}, _SCOPE),
    "optgroup": ({"option", "optgroup"}, _SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)

    def elements(self) -> list["Element"]:
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if not isinstance(child, str)]


def parse(html: str) -> Element:
    """Parse a page and return its body element. Accepts any string, including malformed HTML."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(_resolve(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attr_text = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        attr_matches = reversed(_ATTRIBUTE.findall(attr_text))
        builder.start(
            tag, {name.lower(): "".join(values) for name, *values in attr_matches}
        )
        if attr_text.endswith("/") and builder.in_foreign_content():
            builder.end(tag)
        elif tag in _RAW_TEXT:
            raw_text = html[
                position : _RAW_TEXT_END[tag].search(html, position).start()
            ]
            builder.text(
                _resolve(raw_text) if tag in ("textarea", "title") else raw_text
            )
            position += len(raw_text)
    builder.text(_resolve(html[position:]))
    return builder.body


def _resolve(text: str) -> str:
    """Unescape character references, truncating decimals to eight digits (already out of range)."""
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Maintains the stack of open elements and applies the HTML tree construction rules."""

    def __init__(self):
        self.body = Element("body")
        self._open = [self.body]
        # Index the depths of open elements by tag so that lookups never scan a deep stack.
        self._depths = defaultdict(list)

    def text(self, text: str) -> None:
        if text and not (self._open[-1].tag in _TABLE_STRUCTURE and text.isspace()):
            self._attach(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        # Head content is never rendered, so the head does not need its own element.
        if tag in ("html", "head", "body", "col", "colgroup"):
            return
        if tag in _TABLE_PARTS:
            self._start_table_part(Element(tag, attributes))
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag == "table":
            self._close({"table"}, _SCOPE)
        element = Element(tag, attributes)
        self._attach(element)
        if tag not in _VOID:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag == self._open[-1].tag and len(self._open) > 1:
            self._pop_to(len(self._open) - 1)
        elif tag == "br":
            self.start(tag, {})
        elif tag == "p":
            if not self._close({tag}, _SCOPE):
                self._attach(Element(tag))
        elif tag == "template":
            self._close({tag}, ())
        elif tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        else:
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)

    def in_foreign_content(self) -> bool:
        return bool(self._depth_of(_FOREIGN, ()))

    def _start_table_part(self, part: Element) -> None:
        """Open a table part, closing invalid ancestors and inserting any implied tbody and tr."""
        depth = self._depth_of({"table"}, _TABLE_SCOPE)
        if not depth:
            return
        parent_tags = (
            ["tbody", "tr"]
            if part.tag in CELLS
            else ["tbody"] if part.tag == "tr" else []
        )
        for implied_tag in parent_tags:
            depth += 1
            if (
                depth == len(self._open)
                or self._open[depth].tag not in _TABLE_STRUCTURE
            ):
                self._open_at(depth, Element(implied_tag))
        self._open_at(depth + 1, part)

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element; blocks open inside it stay open and are moved after it."""
        depth = self._depth_of({tag}, _SCOPE)
        if not depth:
            return
        formatting_element, *descendants = self._open[depth:]
        self._pop_to(depth)
        for parent, block in zip([formatting_element, *descendants], descendants):
            if block.tag in BLOCKS:
                parent.children.pop()
        for block in (element for element in descendants if element.tag in BLOCKS):
            if formatting_element.attributes:
                block.children = [
                    Element(tag, formatting_element.attributes, block.children)
                ]
            self._attach(block)
            self._push(block)

    def _open_at(self, depth: int, element: Element) -> None:
        self._open[depth - 1].children.append(element)
        self._pop_to(depth)
        self._push(element)

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _attach(self, node: Element | str) -> None:
        """Append to the current element, foster-parenting non-cell content before its table."""
        if self._open[-1].tag in _TABLE_STRUCTURE:
            self._open[self._depth_of({"table"}, ()) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _close(self, tags, scope_tags) -> bool:
        if depth := self._depth_of(tags, scope_tags):
            self._pop_to(depth)
        return bool(depth)

    def _depth_of(self, tags, scope_tags) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        is_out_of_scope = (
            0 < depth < len(self._open) - 1 and self._innermost(scope_tags) > depth
        )
        return 0 if is_out_of_scope else depth

    def _innermost(self, tags) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )
