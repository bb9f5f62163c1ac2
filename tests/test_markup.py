"""Tests for per-page parsing, using synthetic malformed and adversarial HTML."""

from dataclasses import asdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pickrank.functions import markup
from pickrank.operators.pages import Layout
from tests import brute_force

BLOCK = '<div class="bx-corretoras" data-name="Alfa">'
ROW = "<tr><td>x</td><td>AAAA3</td></tr>"


def blocks(html, **layout):
    return markup.broker_blocks(html, **asdict(Layout(**layout)))


def text(html):
    return "\n".join(filter(None, markup.marked_lines(html))) or None


@pytest.mark.parametrize(
    ("inside", "tickers"),
    [
        (f"<table><tbody>{ROW}{ROW}</tbody></table>", ["AAAA3", "AAAA3"]),
        (f"<table>{ROW}</table>", []),
        (f"<tbody></tbody><tbody>{ROW}</tbody>", []),
        ("<tbody><tr><td>AAAA3</td></tr><tr><th>x</th><td>AAAA3</td></tr>", []),
        ("<tbody><tr><td>x</td><td> &nbsp;\t</td></tr>", []),
        (
            "<tbody><tr><td>x</td><td> <b>AAAA</b> <i>3</i><!-- F --> <br></td></tr>",
            ["AAAA3"],
        ),
        (
            "<tbody><tr><td>x</td><td>a &amp;amp; b<script>'</td>'</script></td></tr>",
            ["a &amp; b"],
        ),
        (
            "<TBODY><TR><TD>x<TD>aaaa3</TR><tr><td>x<td>BBBB3<td>5%</tr>",
            ["aaaa3", "BBBB35%"],
        ),
        ("<tbody><tr><td/><td>AAAA3</span></td></tr>", ["AAAA3"]),
        ("<tbody><tr><td>x</td><td>1 < 2</td></tr>", ["1 < 2"]),
    ],
)
def test_extracts_tickers_from_block(inside, tickers):
    assert blocks(f"{BLOCK}{inside}</div><tbody>{ROW}</tbody>") == [("Alfa", tickers)]


@pytest.mark.parametrize(
    ("opening", "brokers"),
    [
        ("<div class=bx-corretoras>", ["Desconhecida"]),
        ("<div class='a bx-corretoras b' data-name=' '>", [""]),
        (
            "<DIV DATA-NAME='&nbsp;A &amp; B' title=\"1 > 0\" CLASS = 'bx-corretoras'>",
            ["A & B"],
        ),
        ("<div class='bx-corretoras-old'>", []),
        ("<div class='BX-CORRETORAS'>", []),
        ("<div title='class=bx-corretoras'>", []),
        ("<span class='bx-corretoras'>", []),
        (f"<!-- {BLOCK}", []),
        (f"<script>'{BLOCK}'</script>", []),
        (f"{BLOCK}<div class='bx-corretoras' data-name='Beta'>", ["Alfa", "Beta"]),
    ],
)
def test_detects_blocks_and_broker_names(opening, brokers):
    assert blocks(f"{opening}<tbody>{ROW}") == [
        (broker, ["AAAA3"]) for broker in brokers
    ]


def test_block_ends_when_ancestor_closes():
    assert blocks(f"<main>{BLOCK}</main><tbody>{ROW}") == [("Alfa", [])]


def test_truncated_tag_is_not_parsed_as_text():
    assert blocks(f"{BLOCK}<tbody><tr><td>x</td><td>AAAA3</t") == [("Alfa", ["AAAA3"])]


def test_parses_custom_layout():
    html = (
        f"<div class=casa id=Beta><tbody>{ROW}</div><div class=casa><tbody>{ROW}</div>"
    )
    result = blocks(
        html, block_class="casa", name_attribute="id", ticker_cell=1, fallback_name="?"
    )
    assert result == [("Beta", ["x"]), ("?", ["x"])]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<body>a<main>b<article>c</article><article>d</article></main></body>", "c"),
        ("<body>a<main>b</main></body>", "b"),
        ("<head><title>a</title></head>b", "b"),
        ("<article><img alt='a'></article>b", None),
        ("<p>a <a href='x'>b</a>\n c<p>d<br>e", "a b c\nd\ne"),
        ("<tr><td>a</td><th>b</th></tr>", "a b"),
        ("<p>a<span class='x ad'><b>b</b></span>c<i class='ads'>d</i>", "acd"),
        ("<div><nav>a<p>b</div>c<aside>d</aside><footer>e", "c"),
        ("<p>a<img class=ad>b", "ab"),
        ("&lt;p&gt;&amp;amp;&nbsp; &#x1F4C8;", "<p>&amp; 📈"),
        ("<article class=ad>a</article>", "a"),
    ],
)
def test_extracts_main_text_from_markup(html, expected):
    assert text(html) == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script ",
        "<script>",
        "<div>",
        "</p>",
        "<b></i>",
        "&#9",
        "9",
        "<a =  ",
    ],
)
def test_parses_adversarial_html_in_linear_time(piece):
    html = f"{BLOCK}<tbody><tr><td><td>&#{piece * 50_000}"
    assert len(blocks(html)) == 1
    assert markup.marked_lines(html) and markup.placed_lines(html)


HTML_FRAGMENTS = [
    BLOCK,
    "<div>",
    "</div>",
    "<tbody>",
    "</tbody>",
    "<tr>",
    "</tr>",
    "<td>",
    "<TD>",
    "</td>",
    "<br>",
    "<b>",
]
HTML_FRAGMENTS += [
    "</b>",
    "<td/>",
    "<!-- <td> -->",
    "<script>'<td>'</script>",
    " AAAA3 ",
    "x y",
    "&amp;",
    "&nbsp;",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_blocks_match_tree_parser_on_malformed_html(fragments):
    html = f"{BLOCK}<tbody><tr>{''.join(fragments)}"
    assert blocks(html) == brute_force.blocks(html)


def wrapped(children):
    tags = [
        "p",
        "div",
        "span",
        "td",
        "li",
        "article",
        "main",
        "nav",
        "div class='ad'",
        "b class=comments",
    ]
    return st.builds(
        lambda tag, inner: f"<{tag}>{''.join(inner)}</{tag.split()[0]}>",
        st.sampled_from(tags),
        st.lists(children),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.recursive(
        st.sampled_from(["a", " b\n", "&nbsp;", "<br>", "<img>", "<!-- c -->"]),
        wrapped,
        max_leaves=25,
    )
)
def test_text_matches_tree_parser(html):
    assert text(html) == brute_force.main_text(html)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("<>/=\"' !-&#;apdivtr1\n"))
def test_arbitrary_input_does_not_raise(html):
    blocks(f"{BLOCK}<tbody><tr><td><td>{html}")
    markup.marked_lines(html)
    markup.placed_lines(html)
