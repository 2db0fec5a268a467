"""Parse possibly malformed HTML into a tree of the content a browser would render.

Follows the HTML standard's rules for implied tags and non-rendered elements. Runs in time linear in the page length.
"""

import html
import re

from wakeline.llm.html_styles import SelectorMatches, StyleSheets


def tag_set(names: str) -> frozenset[str]:
    """Parse whitespace-separated tag names into a set."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption tr")
_ENDS_PARAGRAPH = (
    HEADINGS
    | LISTS
    | tag_set("address article aside blockquote center dd details dialog div dl dt")
)
_ENDS_PARAGRAPH |= tag_set(
    "fieldset figcaption figure footer form header hgroup hr li listing main nav p pre search"
)
_ENDS_PARAGRAPH |= tag_set("section summary table xmp")
BLOCKS = _ENDS_PARAGRAPH | _TABLE_PARTS | tag_set("legend optgroup option select")
_VOID = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = tag_set("iframe noembed noframes noscript script style textarea title xmp")
_NOT_RENDERED = tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title video"
)
_IGNORED_TAGS = tag_set("body colgroup head html")
_SCOPE = tag_set("applet button caption marquee object table td template th")
_TABLE_SCOPE = tag_set("table template")

# Maps a start tag to (open elements it implicitly closes, scope elements that bound the search for them).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), BLOCKS),
    "li": (tag_set("li"), _SCOPE | LISTS),
    "option": (tag_set("option"), tag_set("select")),
    "optgroup": (tag_set("optgroup option"), tag_set("select")),
    "tr": (CELLS | tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE | tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | tag_set("caption"), (_TABLE_PARTS, _TABLE_SCOPE)),
}

# Foreign (non-HTML) content: its root elements, the elements that can embed HTML, and the HTML tags that close it.
_FOREIGN = tag_set("math svg")
_HTML_INTEGRATION_POINTS = tag_set("desc foreignobject mi mn mo ms mtext title")
_FOREIGN_BREAKOUT_TAGS = BLOCKS | tag_set(
    "b big br code em embed i img meta nobr ruby s small span strike strong sub sup tt u var"
)

_MARKUP = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+) >?
           | !--(?: -?> | .*?(?: --!?> | \Z ) )
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element whose `children` are elements and text strings. Hidden text is omitted."""

    __slots__ = (
        "attributes",
        "children",
        "is_rendered",
        "is_visible",
        "matches",
        "style",
        "tag",
    )

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        style: dict[str, str],
        matches: SelectorMatches,
    ):
        self.tag = tag
        self.attributes = attributes
        self.style = style
        self.matches = matches
        self.children: list[Element | str] = []
        self.is_rendered = self.is_visible = True

    def shows(self, child_tag: str | None) -> bool:
        """Return whether a child (None for text) is rendered. A closed `<details>` renders only its `<summary>`."""
        return self.is_rendered and (
            self.tag != "details" or "open" in self.attributes or child_tag == "summary"
        )


class Page:
    """A parsed HTML page with its `root` element, optional `title` and markup `size`.

    Style sheets also apply to the markup that precedes them, so a page with styles is parsed in two passes.
    """

    def __init__(self, markup: str):
        markup = (
            markup.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        self.title: str | None = None
        self.size = len(markup)
        self._outer: dict[str, dict[str, str]] = {"html": {}, "body": {}}
        self._build(markup, StyleSheets([]))
        styles = StyleSheets(self._sheets)
        if styles or any(
            attributes.keys() & {"hidden", "style"}
            for attributes in self._outer.values()
        ):
            self._build(markup, styles)

    def _build(self, markup: str, styles: StyleSheets) -> None:
        self._styles = styles
        self._sheets: list[str] = []
        self._depths: dict[str, list[int]] = {}
        self.root = Element("", {}, {}, SelectorMatches())
        for tag, attributes in self._outer.items():
            self.root = self._styled(tag, attributes, self.root)
        self._open = [self.root]
        self._read(markup)

    def _read(self, markup: str) -> None:
        position = 0
        while match := _MARKUP.search(markup, position):
            self._add_text(_unescape(markup[position : match.start()]))
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag in self._outer:
                self._outer[tag] = (
                    _parse_attributes(match["attributes"]) | self._outer[tag]
                )
            if not tag or tag in _IGNORED_TAGS:
                continue
            if match["slash"]:
                self._end(tag)
                continue
            self._start(tag, _parse_attributes(match["attributes"]))
            if match["attributes"].endswith("/") and (
                "svg" in self._depths or "math" in self._depths
            ):
                self._end(tag)
            elif tag in _RAW_TEXT:
                end = (
                    re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                    .search(markup, position)
                    .start()
                )
                self._add_raw_text(tag, markup[position:end])
                position = end
        self._add_text(_unescape(markup[position:]))

    def _add_text(self, text: str) -> None:
        if text and self._open[-1].is_visible and self._open[-1].shows(None):
            self._open[-1].children.append(text)

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "title" and self.title is None and "svg" not in self._depths:
            self.title = " ".join(_unescape(text).split())
        elif tag == "style" and self._open[-1].attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self._sheets += [] if "template" in self._depths else [text]
        else:
            self._add_text(_unescape(text) if tag == "textarea" else text)

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        while tag in _FOREIGN_BREAKOUT_TAGS and self._innermost(
            _FOREIGN
        ) > self._innermost(_HTML_INTEGRATION_POINTS):
            self._close_from(self._innermost(_FOREIGN))
        if tag in _TABLE_PARTS and "table" not in self._depths:
            self._add_text(" ")
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        if tag in _TABLE_PARTS:
            self._close_from(self._innermost(_TABLE_SCOPE | _TABLE_PARTS) + 1)
            if tag in CELLS and self._open[-1].tag != "tr":
                self._push("tr", {})
        self._push(tag, attributes)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = self._styled(tag, attributes, self._open[-1])
        if element.is_rendered:
            self._open[-1].children.append(element)
        if tag not in _VOID:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def _styled(self, tag: str, attributes: dict[str, str], parent: Element) -> Element:
        style, matches = self._styles.style(tag, attributes, parent.matches)
        element = Element(tag, attributes, style, matches)
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        is_displayed = (
            style["display"] != "none" if "display" in style else not is_hidden
        )
        element.is_rendered = (
            is_displayed and tag not in _NOT_RENDERED and parent.shows(tag)
        )
        visibility = style.get("visibility")
        element.is_visible = visibility == "visible" or (
            parent.is_visible and visibility not in ("hidden", "collapse")
        )
        return element

    def _end(self, tag: str) -> None:
        if len(self._open) > 1 and self._open[-1].tag == tag:
            self._close_from(len(self._open) - 1)
        elif tag == "br":
            self._push(tag, {})
        elif tag == "p":
            self._start(tag, {})
            self._end(tag)
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _NOT_RENDERED:
            self._close({tag}, frozenset())
        else:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPE | LISTS if tag == "li" else _SCOPE,
            )

    def _close(self, wanted: frozenset[str] | set[str], scope: frozenset[str]) -> bool:
        """Close the innermost `wanted` element and its descendants, unless a `scope` element is open inside it.

        A misnested inline element is not closed while it contains an open block, unless the inline element is hidden.
        Returns whether an element was closed.
        """
        depth = self._innermost(wanted)
        if not depth or self._innermost(scope) > depth:
            return False
        element = self._open[depth]
        is_plain_inline = element.tag not in BLOCKS and element.tag not in _SCOPE
        if (
            is_plain_inline
            and element.is_rendered
            and element.is_visible
            and self._innermost(BLOCKS) > depth
        ):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]

    def _innermost(self, wanted: frozenset[str] | set[str]) -> int:
        """Return the depth of the innermost open element with a `wanted` tag, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in wanted if tag in self._depths), default=0
        )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value when a name is duplicated."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
