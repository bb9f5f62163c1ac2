"""Lenient HTML parsing for the per-page extraction step.

Spark's XML functions reject ordinary HTML and a regular expression cannot track nesting, so this
step runs in Python. It accepts any text. Missing tags are never inferred: an element closes at its
own end tag, an ancestor's end tag, or the end of the page.
"""

import html
import re
import sys
from bisect import bisect_left
from collections import namedtuple
from collections.abc import Iterator
from itertools import accumulate, groupby

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACES = re.compile(f"[{WHITE_SPACE}]+")

# This pattern behaves the same in the Python and Java regex engines.
SENTENCE_END = r"""[.!?…]["'”’»)]*( |$)|[。！？]"""

_TAG_BODY = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?i:(script|style)(?=[\s/>]){_TAG_BODY}(?<!/)>.*?(?:</\1\s*>|\Z))
      | (/?[a-zA-Z][^\s/>]*+)(?:>|({_TAG_BODY})>?)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_SELF_CLOSING = frozenset(["/", " /", '"/', "'/"])
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
) | {""}
_BREAKS = frozenset("p div section li tr br h1 h2 h3 h4 h5 h6".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS = frozenset(["td", "th"])
_CLUTTER_TAGS = frozenset(["head", "nav", "aside", "footer"])
_CLUTTER_CLASSES = frozenset(["ad", "comments"])
_INLINE = frozenset(
    "a abbr b cite code em font i img mark q s small span strong sub sup time u".split()
) | {""}
_TEXT_FLOW = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr pre blockquote".split()
)
_MAX_DATA_CELL = 120

_Place = namedtuple("_Place", "tag line block box in_link is_hidden")


def collapse_spaces(text: str) -> str:
    """Trim `text` and collapse each run of whitespace to a single space."""
    return _SPACES.sub(" ", text).strip(" ")


def _unescape_html(text: str) -> str:
    # Truncate numeric entities: Python rejects integers with thousands of digits, and eight is already out of range.
    return html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


class Page:
    """A parsed page with tags in source order. Elements are identified by start tag index; 0 is the root.

    `names[i]` is lowercase, starts with `/` for an end tag and is empty for a comment, script or
    style. `texts[i]` is the raw text after tag `i`, and element `i` ends before tag `ends[i]`.
    """

    def __init__(self, source: str):
        parts = _MARKUP.split(source)
        self.texts = parts[::4]
        self.names = names = ["#page"] + [
            name.lower() if name else "" for name in parts[2::4]
        ]
        self._bodies = bodies = [""] + parts[3::4]
        self.ends = ends = [len(names)] * len(names)
        open_elements = []
        open_counts = dict.fromkeys(names, 0)
        end_to_start = {name: name[1:] for name in open_counts if name[:1] == "/"}
        for tag, name in enumerate(names):
            if name in end_to_start:
                name, closed_name = end_to_start[name], None
                while closed_name != name and open_counts.get(name):
                    element = open_elements.pop()
                    ends[element], closed_name = tag, names[element]
                    open_counts[closed_name] -= 1
            elif name in _VOID or (bodies[tag] and bodies[tag][-2:] in _SELF_CLOSING):
                ends[tag] = tag
            else:
                open_elements.append(tag)
                open_counts[name] += 1

    def find(self, name: str, root: int = 0) -> list[int]:
        """Return the descendants of `root` with the given tag name."""
        return [
            tag for tag in range(root + 1, self.ends[root]) if self.names[tag] == name
        ]

    def nth(self, n: int, name: str, root: int = 0) -> int | None:
        """Return the nth (1-based) descendant of `root` with the given tag name, or None if there are fewer."""
        index = root
        try:
            for _ in range(n):
                index = self.names.index(name, index + 1, self.ends[root])
        except ValueError:
            return None
        return index

    def attributes(self, element: int) -> dict[str, str]:
        """Return the element's decoded attribute values, keyed by lowercase name."""
        matches = _ATTRIBUTE.findall(self._bodies[element])
        return {
            name.lower(): _unescape_html(double or single or unquoted)
            for name, double, single, unquoted in matches
        }

    def classes(self, element: int) -> list[str]:
        """Return the tokens of the element's `class` attribute."""
        return (
            self.attributes(element).get("class", "").split()
            if self._bodies[element]
            else []
        )

    def is_clutter(self, element: int) -> bool:
        """Check whether the element's tag or class marks it as boilerplate, such as navigation, ads or comments."""
        return self.names[element] in _CLUTTER_TAGS or not _CLUTTER_CLASSES.isdisjoint(
            self.classes(element)
        )


def broker_blocks(
    source: str,
    block_class: str,
    name_attribute: str,
    ticker_cell: int,
    fallback_name: str,
) -> list[tuple[str, list[str]]]:
    """Extract `(broker, tickers)` from each `div` with `block_class`, including those without tickers."""
    page, blocks = Page(source), []
    for block in page.find("div"):
        if block_class not in page.classes(block):
            continue
        table = page.nth(1, "tbody", block)
        cells = (
            [page.nth(ticker_cell, "td", row) for row in page.find("tr", table)]
            if table
            else []
        )
        tickers = [
            _join_text_fragments(page.texts[cell : page.ends[cell]])
            for cell in cells
            if cell
        ]
        broker = (
            page.attributes(block).get(name_attribute, fallback_name).strip(WHITE_SPACE)
        )
        blocks.append((broker, [ticker for ticker in tickers if ticker]))
    return blocks


def _join_text_fragments(fragments: list[str]) -> str:
    return "".join(
        [
            _unescape_html(fragment).strip(WHITE_SPACE)
            for fragment in fragments
            if fragment
        ]
    )


def marked_lines(source: str) -> list[str]:
    """Extract lines from the first `article`, falling back to `main` then `body`, and skip marked boilerplate."""
    return [text for _, text in _extract_tagged_lines(Page(source))]


def wrapped_lines(source: str) -> list[tuple]:
    """Return the non-empty `marked_lines` as `(text, is_prose, wraps, is_like_lead, thread, item)`.

    The lead is the first prose line, or the first line if there is no prose. For each later line, `wraps`
    counts the enclosing containers that neither contain the lead nor continue it with prose of their own.
    `thread` and `item` are the two outermost of these, or 0. `is_like_lead` is true if the lead is nested
    equally deep in its own containers, and the outermost container of each has the same tag and classes.
    """
    page, parents = Page(source), {0: 0}
    contexts = list(_iter_text_contexts(page, parents))
    lines = [(text, contexts[tag]) for tag, text in _extract_tagged_lines(page) if text]
    prose_flags = [
        ctx.block not in _HEADINGS and bool(re.search(SENTENCE_END, text))
        for text, ctx in lines
    ]
    lead_index = prose_flags.index(True) if any(prose_flags) else 0

    lead_ancestors = [lines[lead_index][1].box if lines else 0]
    while lead_ancestors[-1]:
        lead_ancestors.append(parents[lead_ancestors[-1]])
    branches = {
        container: (0, lead_depth, 0, 0)
        for lead_depth, container in enumerate(lead_ancestors)
    }
    prose_containers = {
        ctx.box
        for (_, ctx), is_prose in zip(lines, prose_flags, strict=True)
        if is_prose
    }
    for container, parent in parents.items():
        depth, lead_depth, thread, item = branches[parent]
        is_in_section = parent == thread and parent in prose_containers
        child_branch = (
            (1, 0, container, 0)
            if is_in_section
            else (
                depth + 1,
                lead_depth,
                thread or container,
                item or thread and container,
            )
        )
        branches.setdefault(
            container,
            branches[parent] if page.names[container] in _CELLS else child_branch,
        )

    def get_signature(container: int) -> tuple:
        return page.names[container], page.classes(container)

    line_features = []
    for index, (text, ctx) in enumerate(lines):
        depth, lead_depth, thread, item = branches[ctx.box if index > lead_index else 0]
        is_like_lead = 0 < depth == lead_depth and get_signature(
            thread
        ) == get_signature(lead_ancestors[lead_depth - 1])
        line_features.append(
            (text, prose_flags[index], depth, is_like_lead, thread, item)
        )
    return line_features


def _extract_tagged_lines(page: Page) -> list[tuple[int, str]]:
    """Return each of the `marked_lines` with the index of the tag where it starts."""
    root = page.nth(1, "article") or page.nth(1, "main") or page.nth(1, "body") or 0
    starts = [root]
    lines = [[]]
    block_ends = set()
    tag = root
    while tag < page.ends[root]:
        name = page.names[tag].lstrip("/")
        is_start = name == page.names[tag]
        if is_start and tag != root and page.is_clutter(tag):
            tag = page.ends[tag]
            # Skip the boilerplate element's own last tag, but still process an ancestor's end tag.
            if page.names[tag : tag + 1] not in ([name], [f"/{name}"]):
                continue
        elif name in _BREAKS or tag in block_ends:
            starts.append(tag)
            lines.append([])
            block_ends.add(page.ends[tag] if is_start else tag)
        elif name in _CELLS:
            lines[-1].append(" ")
        lines[-1].append(_unescape_html(page.texts[tag]))
        tag += 1
    return [
        (start, collapse_spaces("".join(line)))
        for start, line in zip(starts, lines, strict=True)
    ]


def placed_lines(source: str) -> list[tuple]:
    """Return the lines outside marked boilerplate as `(text, link_chars, tag, box, parent_box, depth)`.

    `tag` names the line's enclosing block. A container is an element that groups blocks, such as a `div`
    or a long table cell. `box` is the nearest container that also holds other lines, and `depth`
    counts the intermediate containers that wrap only this line.
    """
    page, lines, parents = Page(source), [], {0: 0}
    for _, line_contexts in groupby(
        _iter_text_contexts(page, parents), key=lambda ctx: ctx.line
    ):
        visible = [ctx for ctx in line_contexts if not ctx.is_hidden]
        fragments = [
            " " * (page.names[ctx.tag] in _CELLS) + _unescape_html(page.texts[ctx.tag])
            for ctx in visible
        ]
        if text := collapse_spaces("".join(fragments)):
            link_chars = sum(
                len(fragment.strip())
                for fragment, ctx in zip(fragments, visible, strict=True)
                if ctx.in_link
            )
            lines.append((text, link_chars, visible[0]))

    starts = [ctx.tag for _, _, ctx in lines]
    line_features = []
    for text, link_chars, ctx in lines:
        container, depth = ctx.box, 0
        while (
            container
            and bisect_left(starts, page.ends[container])
            - bisect_left(starts, container)
            == 1
        ):
            container, depth = parents[container], depth + 1
        line_features.append(
            (text, link_chars, ctx.block, container, parents[container], depth)
        )
    return line_features


def _iter_text_contexts(page: Page, parents: dict[int, int]) -> Iterator[_Place]:
    """Yield the layout context of the text after each tag, recording each container's parent in `parents`."""
    char_offsets = list(accumulate(map(len, page.texts), initial=0))
    line = 0
    stack = [_Place(0, 0, "", 0, False, False)]
    for tag, name in enumerate(page.names):
        is_start = name[:1] != "/" and page.ends[tag] > tag
        is_inline = name.lstrip("/") in _INLINE
        if name.lstrip("/") in _CELLS:
            # Treat short cells as data on a shared line, and long cells as layout containers.
            is_long = (
                is_start
                and char_offsets[page.ends[tag]] - char_offsets[tag] > _MAX_DATA_CELL
            )
            is_inline = not is_long and stack[-1].block not in _CELLS
        line += not is_inline
        while page.ends[stack[-1].tag] <= tag:
            stack.pop()
        parent = stack[-1]
        if is_start:
            container = parent.box if is_inline or name in _TEXT_FLOW else tag
            parents.setdefault(container, parent.box)
            block = parent.block if is_inline else name
            in_link = parent.in_link or name == "a"
            is_hidden = name != "body" and (parent.is_hidden or page.is_clutter(tag))
            stack.append(_Place(tag, line, block, container, in_link, is_hidden))
        yield stack[-1]._replace(tag=tag, line=line)
