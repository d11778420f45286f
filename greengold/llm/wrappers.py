"""Article extraction by wrapper induction over pages from the same site.

Pages are aligned one at a time against a growing tree of slots using simple tree matching (Yang, 1991). Text
that is constant within a slot is template, and text that varies is content. Ads and comments also vary, so the
article is taken to be the subtree that contains most of the varying prose.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from greengold.llm.dom import HEADING_TAGS, PROSE_TAGS, Node, Run

# Above this count, unnamed siblings are treated as list items rather than layout columns.
_MAX_COLUMNS = 8
# Matching cost is the product of two nodes' child counts, so above this many labels children are grouped by tag only.
_MAX_LABELS = 64
# A page with less than this fraction of new text is a near-duplicate and gives no evidence about the template.
_MIN_NEW_SHARE = 0.05
_CONSTANT_SHARE = 0.8
_MENU_LINK_SHARE = 0.6
_MAIN_SHARE = 0.6
_CELLS = frozenset({"td", "th"})


@dataclass(eq=False)
class Slot:
    """A position in a site's layout, with text statistics aggregated across pages."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    pages_by_text: Counter = field(default_factory=Counter)
    texts: int = 0
    chars: int = 0
    linked_chars: int = 0
    pages: int = 0
    prose: float = 0.0


def extract_articles(pages: Sequence[Node]) -> list[str]:
    """Extract the main text of each parsed page from one site. With a single page, only layout cues are available."""
    trees = [_merge_repeated_nodes([_remove_boilerplate(page)]) for page in pages]
    wrapper = Wrapper(trees)
    return [
        "\n".join(run.text for run in sorted(wrapper.article(tree))) for tree in trees
    ]


def match_trees(slot: Slot, node: Node) -> list[tuple[Node, Slot]]:
    """Return the maximum matching of two trees that pairs equal labels and preserves ancestry and sibling order."""
    if slot.label != node.label:
        return []
    # Each DP cell holds the best matching size for two prefixes of the child lists, and its pairs as a linked list.
    row = [(0, None)] * (len(node.children) + 1)
    for slot_child in slot.children:
        prev_row, row = row, [(0, None)]
        for column, child in enumerate(node.children):
            best = (
                prev_row[column + 1]
                if prev_row[column + 1][0] >= row[-1][0]
                else row[-1]
            )
            pairs = match_trees(slot_child, child)
            size = prev_row[column][0] + len(pairs)
            row.append((size, (pairs, prev_row[column][1])) if size > best[0] else best)
    matching, backpointer = [(node, slot)], row[-1][1]
    while backpointer:
        pairs, backpointer = backpointer
        matching += pairs
    return matching


class Wrapper:
    """The slot tree shared by a set of pages, and each page's non-template text in those slots."""

    def __init__(self, trees: Sequence[Node]):
        self._root = Slot("body")
        self._slots = {}
        self._originals = 0
        seen = set()
        for tree in trees:
            self._align(tree)
            texts = {run.text for run in tree.all_runs()}
            is_original = sum(map(len, texts - seen)) > _MIN_NEW_SHARE * sum(
                map(len, texts)
            )
            self._count(tree, is_original)
            seen |= texts
        self._content, self._prose = {}, {}
        for tree in trees:
            self._weigh(tree, tree)

    def _align(self, tree: Node) -> None:
        """Assign each node to a slot. An unmatched node gets a new slot directly after its left sibling's."""
        self._slots.update(match_trees(self._root, tree))
        for node in tree.walk():
            siblings = self._slots[node].children
            insert_index = 0
            for child in node.children:
                if child not in self._slots:
                    self._slots[child] = Slot(child.label)
                    siblings.insert(insert_index, self._slots[child])
                insert_index = siblings.index(self._slots[child], insert_index) + 1

    def _count(self, tree: Node, is_original: bool) -> None:
        self._originals += is_original
        for node in tree.walk():
            slot = self._slots[node]
            slot.pages += 1
            slot.chars += sum(len(run.text) for run in node.runs)
            slot.linked_chars += sum(run.linked_chars for run in node.runs)
            if is_original and node.runs:
                texts = {run.text for run in node.runs}
                slot.pages_by_text.update(texts)
                slot.texts += len(texts)

    def _is_template(self, text: str, slot: Slot, parent: Node) -> bool:
        page_count = slot.pages_by_text[text]
        if parent.tag in PROSE_TAGS | _CELLS:
            # Use a stricter threshold, since articles occasionally share a line or subheading.
            return page_count >= max(
                _CONSTANT_SHARE * self._originals,
                2 if len(slot.pages_by_text) == 1 else 3,
            )
        is_low_cardinality = 2 * len(slot.pages_by_text) <= slot.texts
        return page_count >= (
            2 if is_low_cardinality else max(_CONSTANT_SHARE * self._originals, 2)
        )

    def _weigh(self, node: Node, parent: Node) -> float:
        """Record the content of the leaves under ``node`` and return the subtree's prose score."""
        slot = self._slots[node]
        is_menu = (
            slot.linked_chars > _MENU_LINK_SHARE * slot.chars
            and parent.tag not in HEADING_TAGS
        )
        content = [
            run
            for run in node.runs
            if not is_menu and not self._is_template(run.text, slot, parent)
        ]
        score = sum(len(run.text) - run.linked_chars / 2 for run in content)
        score += sum(self._weigh(child, node) for child in node.children)
        # Down-weight repeated multi-part records, such as comments or teasers, relative to one long text.
        if node.tag not in PROSE_TAGS and len(node.children) > 1:
            score /= math.sqrt(node.copies)
        self._content[node], self._prose[node] = content, score
        slot.prose += score
        return score

    def _usual_prose(self, node: Node) -> float:
        """Return the mean prose score of the node's slot, boosted for ``article``, ``main`` or ``h1`` content."""
        tags = {descendant.tag for descendant in node.walk() if self._prose[descendant]}
        boost = (8 if tags & {"article", "main"} else 1) * (3 if "h1" in tags else 1)
        return boost * self._slots[node].prose / self._slots[node].pages

    def _content_under(self, nodes: Sequence[Node]) -> list[Run]:
        return [
            run
            for node in nodes
            for descendant in node.walk()
            for run in self._content[descendant]
        ]

    def _main_child(self, region: Node) -> Node | None:
        """Return the child container with most of the region's prose, or None if the article extends beyond it."""
        scores = {child: self._usual_prose(child) for child in region.children}
        main = max(scores, key=scores.get, default=None)
        if region.tag == "article" or not main or main.tag in PROSE_TAGS:
            return None
        content_tags = {
            node.tag
            for node in main.walk()
            for leaf in node.children
            if self._content[leaf]
        }
        child_tags = {child.tag for child in region.children if self._prose[child]}
        # A paragraph directly under the body is more likely a footnote than the article, unless it has a sibling heading.
        spans_siblings = "p" in child_tags and (
            region.tag != "body" or not HEADING_TAGS.isdisjoint(child_tags)
        )
        is_title = bool(content_tags) and content_tags <= HEADING_TAGS
        return (
            None
            if spans_siblings
            or is_title
            or scores[main] <= _MAIN_SHARE * sum(scores.values())
            else main
        )

    def article(self, tree: Node) -> set[Run]:
        """Return the article's text runs, descending the tree while a single child holds most of the prose."""
        region, headings = tree, []
        while main := self._main_child(region):
            # The title is often outside the element that contains the paragraphs.
            for sibling in region.children[: region.children.index(main)]:
                headings += (
                    [sibling]
                    if sibling.tag in HEADING_TAGS
                    else [node for node in sibling.walk() if node.tag == "h1"]
                )
            region = main
        runs = self._content_under([*headings, region])
        # If every page has the same article, none of its text varies, so fall back to the article element.
        article_node = next(
            (node for node in tree.walk() if node.tag == "article"), None
        )
        return set(
            article_node.all_runs()
            if article_node and not self._slots[article_node].prose
            else runs
        )


def _remove_boilerplate(page: Node) -> Node:
    """Drop nodes marked up as boilerplate, unless they contain a content landmark and most of the page's text."""

    def count_unlinked_chars(node: Node) -> int:
        return sum(len(run.text) - run.linked_chars for run in node.all_runs())

    def contains_article(node: Node) -> bool:
        return (
            not landmarks.isdisjoint(node.walk())
            and len(node.all_runs()) > 1
            and 2 * count_unlinked_chars(node) > count_unlinked_chars(page)
        )

    nodes = page.walk()
    landmarks = {node for node in nodes if node.tag in ("h1", "main")}
    landmarks.update([node for node in nodes if node.tag == "article"][:1])
    boilerplate = {
        node for node in nodes if node.is_furniture and not contains_article(node)
    }
    for node in reversed(nodes):
        node.children = [
            child
            for child in node.children
            if child not in boilerplate and (child.runs or child.children)
        ]
    return page


def _merge_repeated_nodes(nodes: list[Node], label: str | None = None) -> Node:
    """Merge ``nodes`` into one and recursively merge repeated children, so that lists of any length align."""
    children = [child for node in nodes for child in node.children]
    counts = Counter(child.label for child in children)
    groups = {}
    for child in children:
        group_label = child.tag if len(counts) > _MAX_LABELS else child.label
        is_column = (
            child.label == child.tag
            and child.tag not in PROSE_TAGS
            and counts[group_label] <= _MAX_COLUMNS
        )
        groups.setdefault(
            (
                group_label,
                child if is_column and child.tag not in ("tr", "section") else None,
            ),
            [],
        ).append(child)
    merged_children = [
        _merge_repeated_nodes(group, group_label)
        for (group_label, _), group in groups.items()
    ]
    runs = [run for node in nodes for run in node.runs]
    return Node(
        nodes[0].tag, label or nodes[0].label, merged_children, runs, copies=len(nodes)
    )
