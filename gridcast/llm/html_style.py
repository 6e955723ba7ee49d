"""The subset of CSS that controls element visibility and line breaks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from gridcast.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)\s*+(!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_CSS_DELIMITER = re.compile(r"""[{};]|"[^"\n]*+"?|'[^'\n]*+'?""")
_COMPOUND_SELECTOR = re.compile(r"(\*|[\w-]*+)((?:[.#][\w-]++)*+)")
_CLASS_OR_ID_SELECTOR = re.compile(r"[.#][\w-]+")
_SCREEN_MEDIA = ("", "all", "screen")


class _Rule(NamedTuple):
    """A selector and its declarations. Rules sort in cascade order, highest precedence last.

    Each step is a compound selector (the tag, classes and id an element must match) and a flag for
    whether it follows a child combinator rather than a descendant combinator.
    """

    specificity: tuple[int, int, int]
    place: int
    steps: list[tuple[set[str], bool]]
    declarations: str


def parse_inline_style(element: Element) -> dict[str, str]:
    """Parse ``display``, ``visibility`` and ``white-space`` from the ``style`` attribute."""
    if not (declarations := element.attributes.get("style")):
        return {}
    matches = sorted(
        _DECLARATION.findall(declarations.lower()), key=lambda entry: bool(entry[2])
    )
    return {name: value for name, value, _ in matches}


def inline_style_sheets(body: Element) -> None:
    """Prepend matching rules from the page's embedded style sheets to each element's inline style.

    Supports tag, class and id selectors with descendant and child combinators. Other selectors,
    and media queries for print or specific screen sizes, are ignored.
    """
    rules = list(_iter_rules(body))
    start_states = {}
    for rule_idx, rule in enumerate(rules):
        start_states.setdefault(min(rule.steps[0][0]), []).append((rule_idx, 0))

    def visit(element: Element, states: set[tuple[int, int]]) -> set[tuple[int, int]]:
        selectors = _get_simple_selectors(element)
        matched = []
        child_states = set()
        for rule_idx, step in states.union(
            *(start_states.get(sel, ()) for sel in selectors)
        ):
            required, is_child = rules[rule_idx].steps[step]
            if step and not is_child:
                child_states.add((rule_idx, step))
            if required <= selectors and step + 1 == len(rules[rule_idx].steps):
                matched.append(rules[rule_idx])
            elif required <= selectors:
                child_states.add((rule_idx, step + 1))
        # Skip the body: pages that hide it with CSS rely on a script to reveal it.
        if matched and element is not body:
            inline_style = element.attributes.get("style", "")
            style = ";".join(
                [*(rule.declarations for rule in sorted(matched)), inline_style]
            )
            element.attributes = element.attributes | {"style": style}
        return child_states

    stack = [(Element("html", children=[body]), set())] if rules else []
    while stack:
        element, states = stack.pop()
        child_states = visit(element, states)
        stack += ((child, child_states) for child in element.elements())


def _get_simple_selectors(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {"*", element.tag, "#" + element.attributes.get("id", ""), *classes}


def _iter_rules(body: Element) -> Iterator[_Rule]:
    blocks = (
        block
        for sheet in _iter_style_sheets(body)
        for block in _iter_rule_blocks(sheet)
    )
    for source_order, (selector, declarations) in enumerate(blocks):
        if steps := _parse_selector(selector):
            prefixes = [sel[0] for required, _ in steps for sel in required - {"*"}]
            specificity = prefixes.count("#"), prefixes.count("."), len(prefixes)
            yield _Rule(specificity, source_order, steps, declarations)


def _iter_style_sheets(body: Element) -> Iterator[str]:
    stack = body.elements()[::-1]
    while stack:
        child = stack.pop()
        if (
            child.tag == "style"
            and child.attributes.get("media", "").lower() in _SCREEN_MEDIA
        ):
            yield _COMMENT.sub("", "".join(child.children))
        elif child.tag != "template":
            stack += reversed(child.elements())


def _iter_rule_blocks(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield (selector, declarations) for rules that set a supported property on all screens."""
    stack, start = [], 0
    for delimiter in _CSS_DELIMITER.finditer(sheet):
        if delimiter[0] == "{":
            prelude = sheet[start : delimiter.start()].strip()
            applies = not stack or stack[-1][-1]
            is_screen = (
                prelude[:6].lower() == "@media"
                and prelude[6:].strip().lower() in _SCREEN_MEDIA
            )
            stack.append(
                (
                    prelude,
                    delimiter.end(),
                    applies and not is_screen,
                    applies and is_screen,
                )
            )
        elif delimiter[0] == "}" and stack:
            prelude, block_start, is_rule, _ = stack.pop()
            matches = is_rule and _DECLARATION.findall(
                sheet[block_start : delimiter.start()].lower()
            )
            if matches and "(" not in prelude:
                declarations = ";".join(
                    f"{name}:{value}{flag}" for name, value, flag in matches
                )
                yield from ((selector, declarations) for selector in prelude.split(","))
        if delimiter[0] in "{};":
            start = delimiter.end()


def _parse_selector(selector: str) -> list[tuple[set[str], bool]]:
    """Parse a selector into steps, or return [] if it uses more than tags, classes and ids."""
    steps = []
    tokens = selector.replace(">", " > ").split()
    for prev_token, token in zip(["", *tokens], tokens):
        if compound := _COMPOUND_SELECTOR.fullmatch(token):
            required = {
                compound[1].lower(),
                *_CLASS_OR_ID_SELECTOR.findall(compound[2]),
            } - {""}
            steps.append((required, prev_token == ">"))
        elif token != ">":
            return []
    return steps
