"""Parse possibly malformed HTML into a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags for prose content, followed by those for page layout.
PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"p ul ol li dl dt dd pre blockquote figure figcaption caption".split(),
}
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Elements nested deeper than this still end a text run but are not added to the tree.
_MAX_DEPTH = 100


class Run(NamedTuple):
    """The text between two block boundaries. ``place`` is the run's index in document order."""

    place: int
    text: str
    linked_chars: int


@dataclass(eq=False)
class Node:
    """A block element or a text leaf with ``runs``. Nodes from different pages can match if their labels are equal."""

    tag: str
    label: str
    children: list["Node"] = field(default_factory=list)
    runs: list[Run] = field(default_factory=list)
    is_furniture: bool = False
    copies: int = 1

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def all_runs(self) -> list[Run]:
        return [run for node in self.walk() for run in node.runs]


def parse_html(html: str) -> Node:
    """Parse a page into a tree of its visible text, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # A character reference with thousands of digits is invalid and exceeds the ``int`` conversion limit.
    builder.feed(re.sub(r"&#[0-9]{100,};?", "�", html))
    builder.close()
    builder.end_run()
    return builder.root


class _OpenElement(NamedTuple):
    """An open element, with the block that receives its text and the state inherited from its ancestors."""

    tag: str
    block: Node
    block_depth: int
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", "body")
        self._stack = [_OpenElement("body", self.root, 0)]
        self._open_tags = Counter()
        self._pieces, self._linked, self._runs = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                self.end_run()
            return
        if tag in _BLOCK_TAGS and not any(map(self._open_tags.get, _IGNORED_TAGS)):
            self.end_run()
            while (
                current := self._stack[-1]
            ).block.tag == "p" or current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(current.block_depth)
        elif tag == "a":
            self.handle_endtag("a")
        if (
            len(self._stack) < _MAX_DEPTH
            or tag in _IGNORED_TAGS
            and not self._stack[-1].unseen
        ):
            self._open(tag, {name: value or "" for name, value in attrs})

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        block, depth = parent.block, parent.block_depth
        if tag in _BLOCK_TAGS:
            block = _build_element(tag, attributes, parent.in_article)
            depth = len(self._stack)
            parent.block.children.append(block)
        is_ignored = parent.unseen or tag in _IGNORED_TAGS or bool(hidden)
        in_link = parent.in_link or "href" in attributes
        in_article = parent.in_article or block.tag in ("article", "main")
        self._stack.append(
            _OpenElement(tag, block, depth, is_ignored, in_link, in_article)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_run()
        if self._open_tags[tag]:
            depth = next(
                depth
                for depth in range(len(self._stack) - 1, 0, -1)
                if self._stack[depth].tag == tag
            )
            # A misnested formatting end tag, such as </em>, does not close blocks opened inside that element.
            if (
                tag in _BLOCK_TAGS
                or tag in _IGNORED_TAGS
                or tag == "a"
                or depth > self._stack[-1].block_depth
            ):
                self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth:
            self.end_run()
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not (current := self._stack[-1]).unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) * current.in_link

    def end_run(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            run = Run(self._runs, text, min(self._linked, len(text)))
            self._stack[-1].block.children.append(Node(TEXT_TAG, TEXT_TAG, runs=[run]))
            self._runs += 1
        self._pieces, self._linked = [], 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class rejects most such sections."""
        return self.parse_bogus_comment(start, report)


def _build_element(tag: str, attributes: dict[str, str], in_article: bool) -> Node:
    keywords, label_suffix = (), ""
    if attributes:
        attribute_text = " ".join(
            attributes.get(key, "")
            for key in ("class", "role", *["id"] * (tag not in HEADING_TAGS))
        )
        keywords = [
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_text)
        ]
        # Drop digits and additional classes, which tend to be page-specific rather than part of the layout.
        label_suffix = re.sub("[0-9]+", "", "".join(attribute_text.split()[:1]))
    is_article_content = in_article or not _ARTICLE_KEYWORDS.isdisjoint(keywords)
    is_site_header = (
        tag == "header" or "header" in keywords
    ) and not is_article_content
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_site_header
        or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    )
    if attributes.get("role") in ("article", "main"):
        tag = attributes["role"]
    return Node(
        tag,
        f"{tag}.{label_suffix}" if label_suffix else tag,
        is_furniture=is_boilerplate,
    )
