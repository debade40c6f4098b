"""Parse HTML into an element tree, tolerating malformed markup and inferring omitted tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# Deeper elements become siblings instead of children, as in browsers. No text is lost.
MAX_NESTING_DEPTH = 128

# Element categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li main nav p pre section summary table xmp".split()
)
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
FOREIGN_TAGS = frozenset("math svg".split())
# Scope boundaries: an explicit or implied end tag cannot close anything outside the innermost one.
SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}
# These tags do not affect text layout and are assumed to be present in the correct positions.
IMPLICIT_TAGS = frozenset("body colgroup head html".split())

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "tr": ({"caption", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "a": ({"a"}, SCOPE_TAGS),
    "button": ({"button"}, SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table"})),
    **dict.fromkeys(ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption"}, {"table"})),
}

# Matches a comment, tag or declaration. Unterminated markup consumes the rest of the input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, list[str]]:
    """Return a page's root element and stylesheets. Accepts any string and runs in linear time."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    html = _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    builder = _TreeBuilder()
    stylesheets = []
    offset = 0
    while markup := _MARKUP.search(html, offset):
        builder.add_text(unescape(html[offset : markup.start()]))
        offset = markup.end()
        closing_slash, name, attribute_text = markup.groups()
        if not name or (tag := name.lower()) in IMPLICIT_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
            continue
        attributes = _parse_attributes(attribute_text) if attribute_text else {}
        builder.start(tag, attributes, self_closing=attribute_text.endswith("/"))
        if tag in RAW_TEXT_TAGS and builder.current.tag == tag:
            raw_text = html[offset : _RAW_TEXT_END[tag].search(html, offset).start()]
            offset += len(raw_text)
            builder.add_text(unescape(raw_text) if tag == "textarea" else raw_text)
            if tag == "style" and attributes.get("media") != "print":
                stylesheets.append(raw_text)
    builder.add_text(unescape(html[offset:]))
    return builder.root, stylesheets


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE.findall(attribute_text))
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = self.current = Element("body")
        self._open = [self.root]
        # Stack depths of open elements by tag, and depths of elements with a deferred end tag.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._overdue: set[int] = set()

    def add_text(self, text: str) -> None:
        if text and not (self.current.tag in TABLE_STRUCTURE_TAGS and text.isspace()):
            self.current.children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in TABLE_PART_TAGS and "table" not in self._depths:
            self.add_text(" ")
            return
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and "p" in self._depths:
            self._close({"p"}, SCOPE_TAGS | {"button"})
        if tag in HEADING_TAGS and self.current.tag in HEADING_TAGS:
            self._pop_to(len(self._open) - 1)
        if tag == "table" and self.current.tag in TABLE_STRUCTURE_TAGS:
            self.end("table")
        if tag in TABLE_PART_TAGS:
            self._complete_table_for(tag)

        element = Element(tag, attributes)
        self._open[min(len(self._open), MAX_NESTING_DEPTH) - 1].children.append(element)
        if tag in VOID_TAGS or (
            self_closing and (tag in FOREIGN_TAGS or self._innermost(FOREIGN_TAGS))
        ):
            return
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self.current = element

    def end(self, tag: str) -> None:
        if tag == self.current.tag:
            self._pop_to(len(self._open) - 1)
        elif tag in ("table", "template"):
            self._close({tag}, ())
        elif tag in TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag == "br":
            self.start("br", {})
        elif tag in FORMATTING_TAGS and self._innermost(BLOCK_TAGS) > self._innermost(
            {tag}
        ):
            # The end tag is misnested inside an open block, so defer it until that block closes.
            if (depth := self._innermost({tag})) > self._innermost(SCOPE_TAGS):
                self._overdue.add(depth)
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS - {tag}
            )
            and tag == "p"
        ):
            self.current.children.append(Element("p"))

    def _complete_table_for(self, tag: str) -> None:
        """Close misplaced elements inside the table and insert any missing row group or row."""
        self._pop_to(self._innermost(TABLE_STRUCTURE_TAGS) + 1)
        if tag in CELL_TAGS and self.current.tag != "tr":
            self.start("tr", {})
        elif tag == "tr" and self.current.tag == "table":
            self.start("tbody", {})

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        """Close the innermost of ``tags``, unless one of ``boundary_tags`` is open inside it."""
        depth = self._innermost(tags)
        if in_scope := bool(depth) and depth > self._innermost(boundary_tags):
            self._pop_to(depth)
        return in_scope

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth or len(self._open) - 1 in self._overdue:
            tag = self._open.pop().tag
            self._overdue.discard(len(self._open))
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
        self.current = self._open[-1]
