"""The main text of web pages, found by comparing pages of the same host.

Pages of a host share templates. Each page is reduced to its layout, a tree in which
siblings with the same name are one place. The layouts of a host are aligned with its
most common one by simple tree matching, so that a place has the same identity on all
pages. What stays constant there around many different articles belongs to the template;
what varies was filled in. The main text is in the article or main elements that hold
most of the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstat.llm.ranking import stored

#: Text is template if at least so many different articles have it in one place, and this part of all that have the place.
FEWEST_ARTICLES = 3
TEMPLATE_PART = 0.5
#: Strings at least this part as long as a page's longest tell its article from others; adverts are shorter.
TELLING_PART = 0.25
#: Elements further down share the place of the last one above.
DEEPEST_PLACE = 40

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SECTIONS = {"article", "body", "center", "div", "html", "main", "section", "table", "tbody", "td", "tr"}
PROSE = {"address", "blockquote", "caption", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ol", "p", "pre", "th", "thead", "ul"}
BLOCKS = SECTIONS | PROSE | {"aside", "footer", "form", "header", "hr", "nav"}
MAIN = ("article", "main")
#: Elements that never hold main text.
ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "script", "select", "style", "svg", "template", "textarea"}
#: A class, id or role says the same if it has one of the first words, and of others only the second ones.
ASIDE_WORDS = set("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split())
PLAIN_WORDS = set("area articles bar block bottom box button buttons consent container form global header icons inner item items left links list main page policy posts primary right secondary section signup site slot text thread top unit wrap wrapper".split())
CLOSED_BY_ITSELF = {"li", "dt", "dd", "td", "th", "tr", "option"}

PAGE = (
    "page_id long, url string, host string, layout long, article long, labels array<string>, parents array<int>, "
    "nodes array<struct<parent:int,place:int,text:long,article:long>>, pieces array<struct<line:int,node:int,text:string>>"
)
TEXT = "page_id long, url string, text string"


def is_aside(names: str) -> bool:
    """Whether one of the names in a class, id or role marks what stands beside the main text."""
    parts = (set(re.findall("[a-z]+", name)) for name in names.lower().split())
    return any(words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS for words in parts)


class Page(HTMLParser):
    """A page as flat lists, closing what it leaves open.

    `nodes` are its blocks as [parent, place in the layout, whether its name marks it as an aside], and
    `pieces` its strings as (line, node, text). The layout is in `labels` and `parents`.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.labels, self.parents, self.nodes, self.pieces = ["html"], [-1], [[-1, 0, False]], []
        self._places: dict[tuple[int, str], int] = {}
        self._open: list[tuple[str, int, int, bool]] = [("html", 0, 0, False)]
        self._line = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and any(x[0] == tag for x in self._open[:3]):
            return
        if tag in BLOCKS:
            self._close("p")
        if tag in CLOSED_BY_ITSELF:
            self._close(tag, within={"ul", "ol", "dl", "table", "select"})
        if tag in BLOCKS or tag == "br":
            self._new_line(tag)
        if tag in VOID:
            return
        _, node, depth, skipped = self._open[-1]
        skipped = skipped or tag in ASIDE or (tag == "header" and not any(x[0] in MAIN for x in self._open))
        about = "" if skipped else " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        named = bool(about) and tag not in ("html", "body", *MAIN) and is_aside(about)
        if not skipped and (tag in BLOCKS or named):
            self.nodes.append([node, self._place(self.nodes[node][1], tag, attrs, depth), named])
            node, depth = len(self.nodes) - 1, depth + 1
        self._open.append((tag, node, depth, skipped))

    def _place(self, parent: int, tag: str, attrs: list[tuple[str, str | None]], depth: int) -> int:
        if depth >= DEEPEST_PLACE:
            return parent
        classes = re.sub("[^a-z ]+", "", (dict(attrs).get("class") or "").lower())
        label = f"{tag} {' '.join(classes.split())}".strip()
        if (parent, label) not in self._places:
            self._places[parent, label] = len(self.labels)
            self.labels.append(label)
            self.parents.append(parent)
        return self._places[parent, label]

    def _new_line(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        else:
            self._line += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._new_line(tag)
        self._close(tag)

    def handle_data(self, data: str) -> None:
        _, node, _, skipped = self._open[-1]
        if not skipped:
            self.pieces.append((self._line, node, data))

    def _close(self, tag: str, within: set[str] = frozenset({"article", "div", "main", "section", "table", "td"})) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return
            if self._open[i][0] in within and tag not in SECTIONS:
                return


def _summed(values: list[int], nodes: list) -> list[int]:
    """The sum over each node and all below it; parents come before their children."""
    values = values.copy()
    for i in range(len(nodes) - 1, 0, -1):
        values[nodes[i][0]] += values[i]
    return values


def described(html: str) -> tuple[int, int, list[str], list[int], list[dict], list[dict]]:
    """(layout, article, labels, parents, nodes, pieces) of a page, as in PAGE.

    A node's `text` stands for its strings, and its `article` for the long strings around
    it; 0 if there are none. Blocks that only their names mark as asides are left out,
    unless they hold most of the page.
    """
    page = Page(html)
    sizes, hashes, telling = ([0] * len(page.nodes) for _ in range(3))
    strings = [" ".join(text.split()) for _, _, text in page.pieces]
    least = TELLING_PART * max(map(len, strings), default=0)
    for (_, node, _), text in zip(page.pieces, strings, strict=True):
        if text:
            value = xxhash.xxh64_intdigest(text)
            sizes[node] += len(text)
            hashes[node] += value
            telling[node] += value if len(text) >= least else 0
    sizes, hashes, telling = (_summed(x, page.nodes) for x in (sizes, hashes, telling))
    left_out = [False] * len(page.nodes)
    for i, (parent, _, named) in enumerate(page.nodes):
        left_out[i] = i > 0 and left_out[parent] or named and 2 * sizes[i] <= sizes[0]
    signed = lambda x: (x + 2**63) % 2**64 - 2**63
    nodes = [
        {"parent": parent, "place": place, "text": signed(hashes[i]) if sizes[i] else 0, "article": signed(telling[0] - telling[i])}
        for i, (parent, place, _) in enumerate(page.nodes)
    ]
    pieces = [{"line": line, "node": node, "text": text} for line, node, text in page.pieces if not left_out[node]]
    layout = signed(xxhash.xxh64_intdigest("\n".join(f"{p} {label}" for p, label in zip(page.parents, page.labels, strict=True))))
    return layout, signed(telling[0]), page.labels, page.parents, nodes, pieces


def aligned(a: tuple[list[str], list[int]], b: tuple[list[str], list[int]]) -> dict[int, int]:
    """Simple tree matching of two layouts (labels, parents): the places of `a` with their partners in `b`.

    Partners have the same label and partners for parents, and children pair up in order.
    Siblings have different labels, so each has one possible partner, and only the order
    is left to choose: that which pairs most places below.
    """
    below = []
    for labels, parents in (a, b):
        children: list[dict[str, int]] = [{} for _ in labels]
        for i, parent in enumerate(parents[1:], 1):
            children[parent][labels[i]] = i
        below.append(children)

    def match(x: int, y: int) -> dict[int, int]:
        ys = below[1][y]
        best: list[tuple[int, dict[int, int]]] = []
        for label, child in below[0][x].items():
            if label in ys:
                own = match(child, ys[label])
                before = max((found for last, found in best if last < ys[label]), key=len, default={})
                best.append((ys[label], before | own))
        return {x: y} | max((found for _, found in best), key=len, default={})

    return match(0, 0) if a[0][0] == b[0][0] else {}


def main_text(labels: list[str], nodes: list[dict], pieces: list[dict], template: set[tuple[int, int]]) -> str:
    """The lines of the article or main elements with most of the text that isn't template, or else of the page."""
    top, gone, groups = [-1] * len(nodes), [False] * len(nodes), {}
    for i, node in enumerate(nodes):
        parent = node["parent"]
        gone[i] = i > 0 and gone[parent] or (node["place"], node["text"]) in template
        top[i] = top[parent] if i else -1
        if top[i] < 0 and labels[node["place"]].split(" ")[0] in MAIN:
            top[i] = parent  # neighbours belong together
    left = [p for p in pieces if not gone[p["node"]]]
    for p in left:
        groups[top[p["node"]]] = groups.get(top[p["node"]], 0) + len(p["text"].strip())
    best = max((t for t in groups if t >= 0 and groups[t]), key=groups.get, default=None)
    lines: dict[int, list[str]] = {}
    for p in left:
        if best is None or top[p["node"]] == best:
            lines.setdefault(p["line"], []).append(p["text"])
    return "\n".join(line for parts in lines.values() if (line := " ".join("".join(parts).split())))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    int_list, long = pa.list_(pa.int32()), pa.int64()
    node = pa.struct([("parent", pa.int32()), ("place", pa.int32()), ("text", long), ("article", long)])
    piece = pa.struct([("line", pa.int32()), ("node", pa.int32()), ("text", pa.string())])
    kinds = [long, long, pa.list_(pa.string()), int_list, pa.list_(node), pa.list_(piece)]
    for batch in batches:
        for start in range(0, len(batch), 500):
            some = batch.slice(start, 500)
            found = zip(*(described(html or "") for html in some.column(3).to_pylist()), strict=True)
            columns = [*some.columns[:3], *(pa.array(c, k) for c, k in zip(found, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PAGE.split(", ")])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = []
        for layout, labels, parents, main, main_labels, main_parents in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            partner = aligned((labels, parents), (main_labels, main_parents))
            own = lambda i, layout=layout, main=main, partner=partner: f"{main} {partner[i]}" if i in partner else f"{layout} {i}"
            slots.append(np.array([xxhash.xxh64_intdigest(own(i)) for i in range(len(labels))], np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(slots, pa.list_(pa.int64()))], ["host", "layout", "slots"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)
        texts = [main_text(labels, nodes, pieces, {(t["place"], t["text"]) for t in template or ()}) for labels, nodes, pieces, template in rows]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def templates(pages: DataFrame) -> DataFrame:
    """(host, layout, template): the constant texts of each layout of the described pages, as (place, text).

    At most two texts can be constant in one place, so a template is never larger than
    the pages that have it, however many there are.
    """
    layouts = pages.groupBy("host", "layout").agg(F.count("*").alias("n"), F.first("labels").alias("labels"), F.first("parents").alias("parents"))
    common = layouts.groupBy("host").agg(F.max_by(F.struct("layout", "labels", "parents"), F.struct("n", "layout")).alias("main"))
    both = layouts.join(common, "host").select(
        "host", "layout", "labels", "parents", F.col("main.layout").alias("main"), F.col("main.labels").alias("main_labels"), F.col("main.parents").alias("main_parents")
    )
    slots = stored(both.mapInArrow(_align, "host string, layout long, slots array<long>"), "layouts")
    seen = pages.join(slots, ["host", "layout"]).select("host", "slots", F.col("article").alias("page"), F.inline("nodes"))
    seen = seen.where("text != 0 AND article != 0").select("host", F.get("slots", F.col("place")).alias("slot"), "text", "article", "page")
    texts = seen.groupBy("host", "slot", "text").agg(F.count_distinct("article").alias("n")).where(F.col("n") >= FEWEST_ARTICLES)
    articles = seen.groupBy("host", "slot").agg(F.count_distinct("page").alias("articles"))
    constant = texts.join(articles, ["host", "slot"]).where(F.col("n") >= TEMPLATE_PART * F.col("articles")).select("host", "slot", "text")
    places = slots.select("host", "layout", F.posexplode("slots").alias("place", "slot"))
    return places.join(constant, ["host", "slot"]).groupBy("host", "layout").agg(F.collect_list(F.struct("place", "text")).alias("template"))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): one row per row of pages (page_id, url, html), the text empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and markup are
    left out. White space within a block becomes one space; blocks are lines. Pages
    without a host share the host ''. NULL and empty pages have no text. Each row stands
    for itself, so repeated rows and NULL ids stay as they are. An empty table gives none.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")
    seen = stored(rows.mapInArrow(_describe, PAGE), "pages")
    template = stored(templates(seen), "templates")
    joined = seen.join(template, ["host", "layout"], "left").select("page_id", "url", "labels", "nodes", "pieces", "template")
    return joined.mapInArrow(_extract, TEXT)
