"""Take the article out of web pages by comparing each page with its nearest neighbour.

Pages of one host share menus, headers, notices and footers. Pages are sorted
by host and URL path, so a page's nearest neighbour by path lies next to it.
The text lines of both are aligned by a longest common subsequence, and lines that both have are
deleted. Elements that can only hold furniture (`nav`, `footer`, forms,
scripts ...) go in any case. Inside the page's `article` or `main` element, paragraphs
and headings stay even if the neighbour quotes them; shared list items, boxes and table cells go.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import slices

# Elements whose text never belongs to an article.
DROPPED = frozenset("nav footer aside form script style noscript template head iframe button select textarea svg dialog menu".split())
# Elements that have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend "
    "li main nav ol p pre section summary table tbody td tfoot th thead tr ul aside dialog menu title".split()
)
# Blocks of running text. In an article they stay, whoever else has them.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd dt caption".split())
# What an open element of this name ends at: a new one of its kind, unless one of the others lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}
# Class names and ids that mark furniture, alone, after a word for a part of the site, or before a word for a container.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer menu nav navbar navigation newsletter notice popup "
    "promo related replies share sharing sidebar social sponsored subscribe widget".split()
)
SITE_PARTS = frozenset("site page main global top bottom primary secondary mobile cookie post article entry user reader".split())
CONTAINERS = frozenset("area articles bar block body box buttons container content form icons item items banner links list media menu notice posts section signup slot thread widget wrapper".split())
# An unclosed tag ends where the next one begins, so that no search runs through the whole page.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^<>]*(?=<)", re.S)
_ADDRESS = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://([^/?#]*))?([^?#]*)"
_LABEL = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}


@dataclass
class Line:
    """A block of text: whether it lies in the main element, in an element that its name marks as furniture, and is running text."""

    text: str
    main: bool
    marked: bool
    prose: bool


def is_furniture(label: str) -> bool:
    """Whether one of an element's class names or ids marks furniture; `has-sidebar` or `share-prices` do not."""
    for name in label.lower().split():
        first, _, rest = name.replace("_", "-").partition("-")
        if name in FURNITURE or first in SITE_PARTS and rest in FURNITURE or first in FURNITURE and rest in CONTAINERS:
            return True
    return False


def read_page(source: str) -> list[Line]:
    """The text lines of a page outside of furniture elements, with character references decoded."""
    lines, held, at = [], [], 0
    # Open elements: name, and whether each is dropped, marked as furniture, or main.
    stack: list[tuple[str, bool, bool, bool]] = []
    opened, inside = Counter(), [0, 0, 0]

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            _, marked, main = inside
            lines.append(Line(text, main > 0, marked > 0, bool(stack) and stack[-1][0] in PROSE))
        held.clear()

    def close(name: str) -> None:
        while stack:
            last, *kinds = stack.pop()
            opened[last] -= 1
            for k, own in enumerate(kinds):
                inside[k] -= own
            if last == name:
                return

    while tag := _TAG.search(source, at):
        if not inside[0]:
            held.append(source[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            held.append("\n")
        if name in BLOCKS:
            end_block()
        if not name or name in EMPTY:
            continue
        if tag[1]:
            if opened[name]:
                close(name)
            continue
        if name in _RAW:
            end = _RAW[name].search(source, at)
            at = end.end() if end else len(source)
            continue
        if name in BLOCKS and stack and stack[-1][0] == "p":
            close("p")
        if name in _ENDS and any(opened[own] for own in _ENDS[name][0]):
            ended, outer = _ENDS[name]
            last = next((own for own, *_ in reversed(stack) if own in ended or own in outer), None)
            if last in ended:
                close(last)
        label = " ".join(a or b or c for a, b, c in _LABEL.findall(tag[3])) if tag[3] else ""
        is_main = name in ("article", "main")
        marked = bool(label) and not is_main and name not in ("html", "body") and is_furniture(label)
        dropped = name in DROPPED or name == "header" and not inside[2]
        if name in BLOCKS or dropped or marked:
            stack.append((name, dropped, marked, is_main))
            opened[name] += 1
            for k, own in enumerate((dropped, marked, is_main)):
                inside[k] += own
    if not inside[0]:
        held.append(source[at:])
    end_block()
    return lines


def common_lines(own: list[str], other: list[str]) -> set[int]:
    """Numbers of the lines of `own` that an alignment with `other` pairs up.

    The k-th copy of a line can only pair with its k-th copy in the other page;
    with that, the longest common subsequence is the longest rising run of
    places, found in n log n steps.
    """
    places = defaultdict(deque)
    for at, line in enumerate(other):
        places[line].append(at)
    pairs = [(k, places[line].popleft()) for k, line in enumerate(own) if places.get(line)]
    tails, ends, before = [], [], []
    for k, (_, at) in enumerate(pairs):
        rank = bisect_left(tails, at)
        tails[rank : rank + 1] = [at]
        ends[rank : rank + 1] = [k]
        before.append(ends[rank - 1] if rank else None)
    out, k = set(), ends[-1] if ends else None
    while k is not None:
        out.add(pairs[k][0])
        k = before[k]
    return out


def _article(page: list[Line], neighbour: list[Line] | None) -> str:
    """The lines of the main element, or without one all lines, each without what the neighbour shares."""
    own = [line for line in page if line.main and not line.marked]
    # An element with the article in it is no furniture, whatever its name.
    own = own or [line for line in page if line.main] or [line for line in page if not line.marked]
    shared = common_lines([line.text for line in own], [line.text for line in neighbour]) if neighbour else set()
    return "\n\n".join(line.text for k, line in enumerate(own) if k not in shared or line.main and line.prose)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come sorted by host and path. Each is compared with the one before it, or else the one after."""

    def rows() -> Iterator[tuple | None]:
        for batch in (part for whole in batches for part in slices(whole, "html")):
            for page_id, url, host, source in zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "host", "html"))):
                yield page_id, url, host, read_page(source or "")

    before = this = None
    done, size = [], 0
    for after in chain(rows(), [None]):
        if this:
            neighbour = next((page[3] for page in (before, after) if page and page[2] == this[2]), None)
            done.append((this[0], this[1], _article(this[3], neighbour)))
            size += len(done[-1][2])
        before, this = this, after
        if done and (size > 1 << 20 or after is None):
            page_id, url, text = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(page_id, pa.int64()), pa.array(url, pa.string()), pa.array(text, pa.string())], names=["page_id", "url", "text"])
            done, size = [], 0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page as plain text: `page_id`, `url` and `text`.

    `pages` needs `page_id`, `url` and `html`; other columns are left aside. White
    space inside a block of text counts as one space, and blocks are separated
    by an empty line. A page without an article, a null one included, has an empty text.
    Pages without a URL are neighbours of each other. Large hosts are spread
    over many tasks by path.
    """
    host, path = (F.regexp_extract(F.coalesce("url", F.lit("")), _ADDRESS, k) for k in (1, 2))
    placed = pages.select(F.col("page_id").cast("long"), "url", "html", F.lower(host).alias("host"), path.alias("path"))
    order = ["host", "path", "page_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_extracted, "page_id long, url string, text string")
