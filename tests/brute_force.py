"""Brute-force reference implementations of logic SQL cannot express, using the standard library's HTML parser."""

import re
import unicodedata
from collections import Counter, defaultdict, namedtuple
from html.parser import HTMLParser

from tests.helpers import read_table_rows

Page = namedtuple("Page", "fetched_at fetch_id site month is_history blocks portfolios")

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
_LINE_BREAK_TAGS = {
    "p",
    "div",
    "section",
    "li",
    "tr",
    "br",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
}


class Node:
    def __init__(self, name, attributes=()):
        self.name, self.children = name, []
        self.attributes = {key: value or "" for key, value in attributes}
        self.classes = set(self.attributes.get("class", "").split())

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.descendants()

    def find_all(self, name):
        return [
            node
            for node in self.descendants()
            if isinstance(node, Node) and node.name == name
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.path[-1].children.append(node)
        if tag not in _VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        if any(node.name == tag for node in self.path):
            while self.path.pop().name != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].name not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def blocks(html):
    broker_blocks = []
    for div in parse_html(html).find_all("div"):
        if "bx-corretoras" in div.classes:
            cells = [
                row.find_all("td")
                for body in div.find_all("tbody")[:1]
                for row in body.find_all("tr")
            ]
            texts = [
                [node for node in row[1].descendants() if isinstance(node, str)]
                for row in cells
                if row[1:]
            ]
            tickers = [
                "".join(fragment.strip() for fragment in fragments)
                for fragments in texts
            ]
            broker_blocks.append(
                (
                    div.attributes.get("data-name", "Desconhecida").strip(),
                    list(filter(None, tickers)),
                )
            )
    return broker_blocks


def main_text(html):
    def render(node):
        if isinstance(node, str):
            return node
        if node.name in ("head", "nav", "aside", "footer") or node.classes & {
            "ad",
            "comments",
        }:
            return ""
        separator = (
            "\0"
            if node.name in _LINE_BREAK_TAGS
            else " " if node.name in ("td", "th") else ""
        )
        return separator + "".join(map(render, node.children)) + separator

    page = parse_html(html or "")
    root = (
        page.find_all("article")
        + page.find_all("main")
        + page.find_all("body")
        + [page]
    )[0]
    lines = [
        " ".join(line.split())
        for line in "".join(map(render, root.children)).split("\0")
    ]
    return "\n".join(filter(None, lines)) or None


def scanned_pages(folder):
    """Parse the valid archived pages in `folder` and return them oldest first."""
    pages = []
    for fetch_id, url, fetched_at, status, body in read_table_rows(
        folder, "portfolio_pages"
    ):
        if status is None or 400 <= status <= 599 or body is None:
            continue
        site = url.rstrip("/")
        month = f"{fetched_at:%Y-%m}"
        if is_history := "/historico/" in site:
            match = re.fullmatch(
                r"(.*)/historico/([0-9]{1,2})/([0-9]{4})", site, re.DOTALL
            )
            if not match or not 1 <= int(match[2]) <= 12:
                continue
            site = match[1]
            month = f"{match[3]}-{int(match[2]):02d}"
        try:
            broker_blocks = blocks(body.decode())
        except UnicodeDecodeError:
            broker_blocks = blocks(body.decode("latin-1"))
        portfolios = [block for block in broker_blocks if block[1]]
        pages.append(
            Page(
                fetched_at, fetch_id, site, month, is_history, broker_blocks, portfolios
            )
        )
    return sorted(pages)


def snapshots(pages):
    return list(
        {(page.site, page.month): page for page in pages if page.portfolios}.values()
    )


def page_picks(pages):
    return [
        (broker, ticker, page.month)
        for page in pages
        for broker, tickers in page.portfolios
        for ticker in tickers
    ]


def top_tens(picks, liquidity):
    """Return each month's top ten tickers as `(month, rank, ticker, votes, volume)` rows."""
    volumes = dict(liquidity)
    votes_by_month = defaultdict(Counter)
    for _, ticker, month in {pick for pick in picks if None not in pick}:
        votes_by_month[month][ticker] += 1
    ranked = []
    for month, votes in votes_by_month.items():
        order = sorted(
            (-count, -(volumes.get(ticker) or 0), ticker)
            for ticker, count in votes.items()
        )
        ranked += [
            (month, rank, ticker, -count, -volume)
            for rank, (count, volume, ticker) in enumerate(order[:10], 1)
        ]
    return ranked


def dated_picks(folder, named=False):
    """Return the distinct picks with no nulls and a valid month. If `named` is set, exclude unknown brokers."""
    return {
        (broker, ticker, month)
        for broker, ticker, month in read_table_rows(folder, "picks")
        if None not in (broker, ticker, month)
        and re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month)
        and not (named and broker in ("", "Desconhecida"))
    }


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def clean_name(name):
    base_chars = [
        char
        for char in unicodedata.normalize("NFD", name)
        if not unicodedata.combining(char)
    ]
    return " ".join("".join(base_chars).lower().split())


def one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
