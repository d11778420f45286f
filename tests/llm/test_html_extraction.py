"""Tests for HTML main-text extraction. All sites and pages in this file are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from greengold.llm.dom import Node, parse_html
from greengold.llm.html_extraction import extract_main_text
from greengold.llm.queries import main_texts
from greengold.llm.wrappers import Slot, extract_articles, match_trees
from tests.helpers import row_multiset
from tests.llm.corpora import prose, table

COOKIE_NOTICE = (
    "This site stores small files on your computer, and by reading on you agree to all of our terms. "
    * 9
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1></header>{first}
        <aside>{advert}</aside>{rest}<footer>Posted {advert}</footer></article>
        <section id="comments">{comments}</section></main><form><label>Mail</label><input></form>""",
    "named": """<div class="page has-sidebar"><div class="topMenu">{menu}</div><h1>{title}</h1><div class="text">
        {first}<div class="ad-slot">{advert}</div>{rest}</div><div class="sidebar"><p>{advert}</div></div>""",
    "meaningless names": """<div class="q">{menu}</div><div class="r"><p>{notice}</div><div class="s">{advert}</div>
        <div class="t"><div class="u"><h1>{title}</h1>{first}<p>Tell your friends!</p><div class="v">{offer}</div>
        {rest}<ul><li><a href="/a">{advert}</a></ul></div><div class="w">{comments}</div></div>""",
    "bare": """<div>{menu}</div>{alert}<div><h2>{title}</h2>{first}{rest}</div><div><p>{notice}<p>{advert}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}</table><center>{notice}</center>""",
}


def generate_site(rng, layout: str, num_pages: int) -> list[tuple[str, str]]:
    """Generate an (HTML, expected article text) pair for each page of a site."""
    pages = []
    for _ in range(num_pages):
        blocks = [
            prose(rng, 5),
            *(prose(rng, rng.randint(20, 60)) for _ in range(rng.randint(2, 6))),
        ]
        comments = (
            f"<div><p>{prose(rng, 2)}</p><div>{prose(rng, 25)}</div></div>"
            for _ in range(rng.randrange(4))
        )
        template_values = {
            "title": blocks[0],
            "first": f"<p>{blocks[1]}</p>",
            "rest": "".join(f"<p>{block}</p>" for block in blocks[2:]),
            "menu": " ".join(
                f'<a href="/">{prose(rng, 1)}</a>' for _ in range(rng.randint(3, 7))
            ),
            "advert": prose(rng, 8),
            "offer": rng.choice(["Half price today", "Two for one"]),
            "alert": rng.choice(["", "<div><div>We are moving house</div></div>"]),
            "comments": "".join(comments),
        }
        pages.append(
            (
                LAYOUTS[layout].format(notice=COOKIE_NOTICE, **template_values),
                "\n".join(blocks),
            )
        )
    return pages


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_article_from_each_layout(draw, layout):
    sources, articles = zip(*generate_site(draw, layout, 12))
    assert extract_articles([parse_html(source) for source in sources]) == list(
        articles
    )


def test_detecting_unmarked_boilerplate_requires_multiple_pages(draw):
    ((source, article),) = generate_site(draw, "meaningless names", 1)
    assert extract_articles([parse_html(source)]) != [article]


def test_tree_matching_preserves_ancestry_and_order():
    def build_tree(node_type, label, *children):
        subtrees = [build_tree(node_type, *child) for child in children]
        return (
            Slot(label, subtrees) if node_type is Slot else Node(label, label, subtrees)
        )

    slot_tree = build_tree(Slot, "r", ("a", "x"), "b", ("a", "x", "y"), "c")
    matches = match_trees(
        slot_tree, build_tree(Node, "r", "c", ("a", "x", "y"), ("d", "b"))
    )
    assert sorted(node.label for node, _ in matches) == ["a", "r", "x", "y"]
    assert slot_tree.children[2] in [slot for _, slot in matches]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain &amp; &#x41;&eacute; \n\t simple", "plain & Aé simple"),
        (
            '<title>t</title><script>s = "</p><p>no"</script><style>p {}</style><!-- <p>no --><p>a',
            "a",
        ),
        (
            "<p><b>un<i>closed<br><p>next</b> one</p></p></div>tail",
            "unclosed\nnext one\ntail",
        ),
        (
            '<p>a<span hidden>b<span>c</span>d</span>e<p style="display: none">f<p>g',
            "ae\ng",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<div><div><h1>A long title</h1></div><div><p>End</div></div>",
            "A long title\nEnd",
        ),
        (
            "<h1>T</h1><p>a<table><tr><td>a long cell of a table</table>",
            "T\na\na long cell of a table",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<![odd]]><p>a &#" + "9" * 5000 + "; b", "a � b"),
        ("<div>" * 5000 + "deep<script>no</script><p>down", "deep\ndown"),
    ],
    ids=range(10),
)
def test_handles_malformed_and_edge_case_markup(source, text):
    assert extract_articles([parse_html(source)]) == [text]


def test_corrupted_pages_do_not_raise(draw):
    for layout in LAYOUTS:
        sources = [source for source, _ in generate_site(draw, layout, 40)]
        splices = ((source, *draw.sample(range(len(source)), 2)) for source in sources)
        assert (
            len(
                extract_articles(
                    [parse_html(source[:i] + source[j:]) for source, i, j in splices]
                )
            )
            == 40
        )


def test_processes_hosts_independently_and_preserves_edge_case_rows(spark, draw):
    pages = [
        (f"https://{layout[0]}.example/", *page)
        for layout in LAYOUTS
        for page in generate_site(draw, layout, 12)
    ]
    pages += [
        ("HTTP://user@Hot.example:80/?a", *page)
        for page in generate_site(draw, "meaningless names", 90)
    ]
    pages += [("http://copies.example/", *generate_site(draw, "semantic", 1)[0])] * 5
    long_article = [prose(draw, 10) for _ in range(20_000)]
    pages += [
        (
            "http://long.example/",
            "".join(f"<div>{line}</div>" for line in long_article),
            "\n".join(long_article),
        )
    ]
    pages += [
        (None, "<p>alone", "alone"),
        (None, "<p>alone", "alone"),
        ("", None, ""),
        ("https://s.example/", "", ""),
    ]
    rows = [(i % 170 or None, *page) for i, page in enumerate(pages)]
    pages_df = table(
        spark, rows, "page_id long, url string, html string, text string"
    ).selectExpr("*", "1 AS host")
    assert row_multiset(extract_main_text(pages_df, cohort_pages=30)) == row_multiset(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_elements(spark, sample):
    def extract_article_text(source: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in pq.read_table(f"{sample}/pages.parquet").to_pylist()
    }
    assert row_multiset(main_texts(spark, sample).drop("url")) == row_multiset(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )
