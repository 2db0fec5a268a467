"""The subset of CSS that controls text visibility and layout.

Supports type, class, id and attribute selectors with descendant and child combinators. Other selectors match nothing.
"""

import re
from collections import defaultdict
from itertools import count
from typing import NamedTuple

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*+:\s*+([\w-]++)\s*+(!\s*+important)?"
)
_CONDITION = re.compile(r"""\*|[.#]?[\w-]++|\[[\w-]++(?:=["']?[^"'\]]*+["']?)?\]""")
_INLINE_SPECIFICITY = (float("inf"),)


class _CompoundSelector(NamedTuple):
    """The simple selectors that one element must match, and whether a child combinator (`>`) precedes them."""

    conditions: frozenset[str]
    is_child: bool


_Selector = tuple[_CompoundSelector, ...]


class SelectorMatches(NamedTuple):
    """The selector prefixes that match an element (`own`), and those that match it or any ancestor (`inherited`)."""

    own: frozenset[_Selector] = frozenset()
    inherited: frozenset[_Selector] = frozenset([()])


class StyleSheets:
    """A page's CSS rules. Matching an element needs only its parent's `SelectorMatches`, regardless of depth."""

    def __init__(self, sheets: list[str]):
        self._rules: dict[_Selector, dict[str, tuple]] = defaultdict(dict)
        self._by_condition: dict[str, set[_Selector]] = defaultdict(set)
        self._order = count()
        for sheet in sheets:
            self._add_sheet(sheet)

    def __bool__(self) -> bool:
        return bool(self._rules)

    def style(
        self, tag: str, attributes: dict[str, str], parent: SelectorMatches
    ) -> tuple[dict[str, str], SelectorMatches]:
        """Return an element's style and selector matches, cascading by importance, specificity, then source order."""
        matched = (
            self._matching(tag, attributes, parent) if self._rules else frozenset()
        )
        declarations = [
            declaration
            for selector in matched
            for declaration in self._rules.get(selector, {}).values()
        ]
        if "style" in attributes:
            declarations += self._claims(attributes["style"], _INLINE_SPECIFICITY)
        inherited = (
            parent.inherited
            if matched <= parent.inherited
            else parent.inherited | matched
        )
        return {
            name: value for *_, name, value in sorted(declarations)
        }, SelectorMatches(matched, inherited)

    def _matching(
        self, tag: str, attributes: dict[str, str], parent: SelectorMatches
    ) -> frozenset[_Selector]:
        features = {"*", tag, f"#{attributes.get('id', '')}"}
        features.update(f".{name}" for name in attributes.get("class", "").split())
        features.update(
            feature
            for name, value in attributes.items()
            for feature in (f"[{name}]", f"[{name}={value}]")
        )
        return frozenset(
            selector
            for feature in features
            for selector in self._by_condition.get(feature, ())
            if selector[-1].conditions <= features
            and selector[:-1]
            in (parent.own if selector[-1].is_child else parent.inherited)
        )

    def _add_sheet(self, sheet: str) -> None:
        """Add a style sheet's top-level rules. Nested rules, such as those in `@media` blocks, are ignored."""
        parts = re.split("([{}])", _COMMENT.sub("", sheet))
        depth = 0
        selectors = ""
        for text, brace in zip(parts[0::2], parts[1::2]):
            if brace == "{" and not depth:
                selectors = text.rpartition(";")[2]
            elif brace == "}" and depth == 1 and _DECLARATION.search(text.lower()):
                for selector in filter(
                    None, map(_parse_selector, selectors.split(","))
                ):
                    self._add_rule(selector, text)
            depth = depth + 1 if brace == "{" else max(0, depth - 1)

    def _add_rule(self, selector: _Selector, css_text: str) -> None:
        kinds = [
            condition[0] for compound in selector for condition in compound.conditions
        ]
        specificity = (
            kinds.count("#"),
            kinds.count(".") + kinds.count("["),
            sum(map(str.isalpha, kinds)),
        )
        cascaded = self._rules[selector]
        for declaration in self._claims(css_text, specificity):
            cascaded[declaration[-2]] = max(
                declaration, cascaded.get(declaration[-2], declaration)
            )
        for length, compound in enumerate(selector, start=1):
            self._by_condition[min(compound.conditions)].add(selector[:length])

    def _claims(self, css_text: str, specificity: tuple) -> list[tuple]:
        matches = _DECLARATION.findall(css_text.lower())
        return [
            (bool(important), specificity, next(self._order), name, value)
            for name, value, important in matches
        ]


def _parse_selector(source: str) -> _Selector | None:
    compounds, is_child = [], False
    for token in source.replace(">", " > ").split():
        if token != ">":
            conditions = _CONDITION.findall(token)
            if "".join(conditions) != token:
                return None
            normalized = (
                text.lower() if text[0].isalpha() else re.sub("[\"']", "", text)
                for text in conditions
            )
            compounds.append(_CompoundSelector(frozenset(normalized), is_child))
        is_child = token == ">"
    return tuple(compounds)
