"""Extract visible text from HTML pages, preserving the rendered layout."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.html_tables import Cell, render_table_lines
from wardwatch.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Tags grouped by how a browser's default stylesheet renders them.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
LINE_BREAKING_TAGS = BLOCK_TAGS | {"caption", "option"}
PREFORMATTED_TAGS = frozenset("pre textarea xmp".split())
INDENTED_TAGS = frozenset("blockquote dd".split())
BLOCK_DISPLAYS = frozenset("block flex grid list-item table".split())
INDENT = "  "
BULLET = "- "

_SPACE_RUN = re.compile(" {2,}")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def with_visible_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add a column with each page's full visible text; see :func:`extract_visible_text`.

    Null HTML yields null and empty HTML yields an empty string. Malformed markup is repaired
    rather than rejected. Each row is rendered independently, including duplicates.
    ``output_col`` is overwritten if it exists; other columns are unchanged.
    """

    @F.arrow_udf("string")
    def render(html_batch: pa.Array) -> pa.Array:
        texts = (
            extract_visible_text(page.as_py()) if page.is_valid else None
            for page in html_batch
        )
        return pa.array(texts, pa.string())

    return pages.withColumn(output_col, render(html_col))


def extract_visible_text(html: str) -> str:
    """Return all visible text on a page, including navigation and footers.

    Blocks start on a new line and paragraphs are separated by a blank line. List items get markers
    and indentation, table cells are aligned, and preformatted text keeps its whitespace. Text is
    omitted if hidden by its tag, the ``hidden`` attribute, a closed ``details`` or ``dialog``, or
    CSS ``display`` or ``visibility``. CSS is read from inline ``style`` attributes and from the
    page's rules with simple tag, class or id selectors.
    """
    root, stylesheets = parse_html(html)
    return "\n".join(
        _PageRenderer(stylesheets).block(root.children, _InheritedStyle()).lines
    )


class _InheritedStyle(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _TextBlock:
    """A block's rendered lines, with flags for a blank line above and below it."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.space_above = self.space_below = False
        self._line: list[str] = []

    def add_words(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        if "  " in text:
            text = _SPACE_RUN.sub(" ", text)
        if not self._line or self._line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def add_preformatted(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self.break_line()
            if line:
                self._line.append(line)

    def add_block(self, lines: list[str], space_above: bool, space_below: bool) -> None:
        self.end_line()
        self.space_below |= space_above
        self._extend(lines)
        self.space_below |= space_below

    def break_line(self) -> None:
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(), []
        if line or (self.lines and not self.space_below):
            self._extend([line])

    def end_line(self) -> None:
        if self._line:
            self.break_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
            self.space_below = True

    def _extend(self, lines: list[str]) -> None:
        if lines and self.space_below:
            self.space_below = False
            if self.lines:
                self.lines.append("")
            else:
                self.space_above = True
        self.lines += lines


class _PageRenderer:
    """Renders a page's elements as text, applying its stylesheets."""

    def __init__(self, stylesheets: Iterable[str]):
        self._rules: dict[str, dict[str, str]] = {}
        for stylesheet in stylesheets:
            for selector, style in _parse_top_level_rules(stylesheet):
                self._rules.setdefault(selector, {}).update(style)
        # Stack holding the next item number of each open list; None for unordered lists.
        self._numbers: list[int | None] = [None]

    def block(
        self, nodes: Iterable[Element | str], inherited: _InheritedStyle
    ) -> _TextBlock:
        output = _TextBlock()
        self._render(nodes, output, inherited)
        output.end_line()
        return output

    def _render(
        self,
        nodes: Iterable[Element | str],
        output: _TextBlock,
        inherited: _InheritedStyle,
    ) -> None:
        for node in nodes:
            if not isinstance(node, str):
                self._render_element(node, output, inherited)
            elif not inherited.visible:
                output.add_words(" ")
            elif inherited.preformatted:
                output.add_preformatted(node)
            else:
                output.add_words(node)

    def _render_element(
        self, element: Element, output: _TextBlock, parent_style: _InheritedStyle
    ) -> None:
        style = self._style(element)
        if not (inherited := _compute_inherited_style(element, style, parent_style)):
            return
        tag = element.tag
        display = style.get("display", "")
        if tag == "br":
            output.break_line()
        elif tag == "table":
            output.add_block(self._table(element, inherited), True, True)
        elif display in BLOCK_DISPLAYS or (
            tag in LINE_BREAKING_TAGS and not display.startswith("inline")
        ):
            self._render_block(element, output, inherited)
        else:
            self._render(element.children, output, inherited)

    def _render_block(
        self, element: Element, output: _TextBlock, inherited: _InheritedStyle
    ) -> None:
        tag, children = element.tag, element.children
        has_margin = tag in PARAGRAPH_TAGS and not (
            tag in LIST_TAGS and inherited.in_list
        )
        prefix = (
            self._marker(element)
            if tag == "li"
            else INDENT if tag in INDENTED_TAGS else ""
        )
        if tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        if tag in LIST_TAGS:
            self._numbers.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            content = self.block(children, inherited._replace(in_list=True))
            self._numbers.pop()
        else:
            content = self.block(children, inherited)
        lines = content.lines
        if prefix and lines:
            lines = [
                prefix + lines[0],
                *(line and " " * len(prefix) + line for line in lines[1:]),
            ]
        output.add_block(
            lines, has_margin or content.space_above, has_margin or content.space_below
        )

    def _marker(self, item: Element) -> str:
        if self._numbers[-1] is None:
            return BULLET
        number = _get_int_attribute(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "

    def _table(self, table: Element, inherited: _InheritedStyle) -> list[str]:
        """Render the caption and any other content outside cells, followed by the aligned rows."""
        rows: list[list[Cell]] = []
        preamble = _TextBlock()

        def collect_rows(parent: Element, parent_style: _InheritedStyle) -> None:
            for node in parent.children:
                tag = getattr(node, "tag", "")
                if tag != "tr" and tag not in ROW_GROUP_TAGS and tag not in CELL_TAGS:
                    self._render([node], preamble, parent_style)
                elif not (
                    computed_style := _compute_inherited_style(
                        node, style := self._style(node), parent_style
                    )
                ):
                    continue
                elif tag in CELL_TAGS:
                    spans = (
                        max(_get_int_attribute(node, name, 1), 1)
                        for name in ("colspan", "rowspan")
                    )
                    align = style.get(
                        "text-align", node.attributes.get("align", "").lower()
                    )
                    rows[-1].append(
                        Cell(
                            self.block(node.children, computed_style).lines,
                            *spans,
                            align,
                        )
                    )
                else:
                    rows.extend([[]] if tag == "tr" else [])
                    collect_rows(node, computed_style)

        collect_rows(table, inherited)
        preamble.end_line()
        return preamble.lines + render_table_lines(rows)

    def _style(self, element: Element) -> dict[str, str]:
        """Resolve an element's CSS declarations, giving precedence to more specific ones."""
        style = {}
        tag = element.tag
        attributes = element.attributes
        if self._rules:
            suffixes = [f".{name}" for name in attributes.get("class", "").split()]
            suffixes += [f"#{attributes['id']}"] if "id" in attributes else []
            for selector in (
                tag,
                *(prefix + suffix for suffix in suffixes for prefix in ("", tag)),
            ):
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(_DECLARATION.findall(attributes["style"].lower()))
        return style


def _compute_inherited_style(
    element: Element, style: dict[str, str], inherited: _InheritedStyle
) -> _InheritedStyle | None:
    """Return the style the element's children inherit, or None if the element is not displayed."""
    tag, attributes = element.tag, element.attributes
    hidden_by_default = "hidden" in attributes or (
        tag == "dialog" and "open" not in attributes
    )
    if (
        tag in HIDDEN_TAGS
        or style.get("display", "none" if hidden_by_default else "") == "none"
    ):
        return None
    if "visibility" in style:
        inherited = inherited._replace(
            visible=style["visibility"] not in ("hidden", "collapse")
        )
    if "white-space" in style or tag in PREFORMATTED_TAGS:
        inherited = inherited._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )
    return inherited


def _parse_top_level_rules(stylesheet: str) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield (selector, declarations) pairs, skipping rules nested in blocks such as ``@media``."""
    parts = re.split("([{}])", _CSS_COMMENT.sub("", stylesheet))
    depth, selectors = 0, ""
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
            continue
        if style := dict(_DECLARATION.findall(text.lower())):
            yield from (
                (selector.strip(), style)
                for selector in selectors.split(",")
                if selector
            )
        depth, selectors = max(depth - 1, 0), ""


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
