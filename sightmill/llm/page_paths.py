"""Split an HTML page into text blocks, each associated with its DOM tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Block-level elements: those that structure prose, and those that define layout regions.
PROSE_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol"
    " p pre summary table tbody td tfoot th thead tr ul".split()
)
REGION_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
# Elements whose content is not rendered as page text, and void elements.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_KEYWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


@dataclass(eq=False)
class TagPath:
    """Aggregated statistics for the elements that share a path of tags and classes.

    ``names`` holds their class, id and role keywords. Text counts exclude descendant paths.
    """

    tag: str
    names: frozenset[str]
    parent: "TagPath | None" = field(repr=False)
    n_elements: int = 0
    holds_several_blocks: bool = False
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0


def split_page(html: str) -> tuple[list[TagPath], list[tuple[TagPath, str]]]:
    """Return tag paths (parents first) and text blocks (in page order). Accepts malformed HTML."""
    parser = _TextBlockParser()
    parser.feed(html)
    parser.close()
    paths, path_by_element = {}, {None: None}
    for element in parser.elements:
        parent = path_by_element[element.parent]
        has_multiple_blocks = element.n_blocks_below > 1
        # Columns and regions without a class can only be distinguished by position.
        needs_own_path = (
            has_multiple_blocks and element.tag in ("div", "td") and not element.classes
        )
        key = (
            element
            if needs_own_path
            else (parent, element.tag, element.classes, element.names)
        )
        if key not in paths:
            paths[key] = TagPath(element.tag, element.names, parent)
        path_by_element[element] = path = paths[key]
        path.n_elements += element.n_blocks_below > 0
        path.holds_several_blocks |= has_multiple_blocks
    for element, text, n_link_chars in parser.blocks:
        path = path_by_element[element]
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_link_chars += min(n_link_chars, len(text))
        path.n_marks += len(_PUNCTUATION.findall(text))
    return list(paths.values()), [
        (path_by_element[element], text) for element, text, _ in parser.blocks
    ]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    classes: str | None = None
    names: frozenset[str] = frozenset()
    parent: "_Element | None" = field(default=None, repr=False)
    n_blocks_below: int = 0


class _TextBlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [_Element("body")]
        # One (element, text, link character count) tuple per block.
        self.blocks: list[tuple[_Element, str, int]] = []
        # Stack of open tags; the element is None for hidden and non-content tags.
        self._open: list[tuple[str, _Element | None]] = [("", self.elements[0])]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._n_link_chars = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in PROSE_TAGS or tag in REGION_TAGS:
            self._start_element(tag, dict(attrs))
        elif tag not in _VOID_TAGS:
            if (
                tag in _NON_CONTENT_TAGS
                or self._element is None
                or _is_hidden(dict(attrs))
            ):
                self._push(tag, None)

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        if self._n_open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data):
        if self._element is not None:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._n_link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    @property
    def _element(self) -> _Element | None:
        return self._open[-1][1]

    def _start_element(self, tag: str, attributes: dict) -> None:
        self._end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        element = None
        if self._element is not None and not _is_hidden(attributes):
            element = _Element(
                tag,
                attributes.get("class"),
                _extract_attribute_keywords(attributes),
                self._element,
            )
            self.elements.append(element)
        self._push(tag, element)

    def _push(self, tag: str, element: _Element | None) -> None:
        self._open.append((tag, element))
        self._n_open[tag] += 1

    def _pop(self) -> str:
        if (element := self._element) is not None:
            self._end_block()
            self._in_link = False
            element.parent.n_blocks_below += element.n_blocks_below
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._parts or (element := self._element) is None:
            return
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append((element, text, self._n_link_chars))
            element.n_blocks_below += 1
        self._parts, self._n_link_chars, self._after_break = [], 0, False


def _extract_attribute_keywords(attributes: dict) -> frozenset[str]:
    """Extract class, id and role keywords. Parts with non-trailing digits are skipped as generated."""
    if not attributes:
        return frozenset()
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    parts = filter(
        str.isalpha,
        (part.rstrip("0123456789") for part in re.split(r"[\W_]+", attr_text)),
    )
    return frozenset(
        word.lower() for part in parts for word in _KEYWORD_PATTERN.findall(part)
    )


def _is_hidden(attributes: dict) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
