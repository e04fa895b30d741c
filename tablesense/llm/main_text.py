"""The main text of web pages, by boosted trees over the nodes of the page."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.llm.trees import STEPS, BoostedTrees

#: Elements that part the text; all others run within a line.
BLOCKS = ("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
          "caption blockquote pre figure figcaption address details summary nav header footer aside form fieldset menu "
          "dialog search select option button label").split()
#: Elements that hold no text of the page. Those of the first kind run to their end tag or the end
#: of the page. The others only count as such if they have an end tag; drawings may end in their own tag.
RAW = "script|style|textarea|title|iframe|noscript"
EMBEDDED = "template|svg|math|object|canvas|audio|video"
#: What elements and words of class, id and role say about the text below them.
MAIN_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "search", "select", "button", "fieldset"}
MAIN_WORDS = {"article", "articlebody", "main", "content", "post", "entry", "story", "maintext"}
OTHER_WORDS = set("""ad ads advert adverts advertisement adsense banner sponsor sponsored promo promotion nav navbar navigation menu
    breadcrumb breadcrumbs header masthead footer sidebar aside complementary contentinfo cookie cookies consent gdpr notice notices alert
    popup modal overlay dialog comment comments disqus replies respond form login signup subscribe subscription newsletter search
    share sharing social related recommended pager pagination toolbar widget widgets""".split())
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)
    |<(?:svg|math)(?=[\s/>]){_ATTRIBUTES}(?<=/)>|<({EMBEDDED})(?=[\s/>]){_ATTRIBUTES}>.*?</\2\s*+>
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>{_ATTRIBUTES})>
    |<(?P<end_>/?)(?P<tag_>[a-z][^\s/>]*+)(?P<more_>[^>]*+)>|<[!?/][^>]*+>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLOSES_P = set(BLOCKS) - {"label", "button", "select", "option"}
_KEPT_OPEN = {"li": {"ul", "ol", "menu"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"}, "dt": {"dl"}, "dd": {"dl"},
              "option": {"select"}}
_TAG = {t: i for i, t in enumerate(BLOCKS)}
_KIND = np.array([min(STEPS - 1, i) for i in (
    0, 0, 1, 1, 2, 2, 3, 4, 4, 4, 4, 4, 4, 5, 5, 6, 5, 6, 6, 7, 7, 7, 7, 7, 7, 7, 7, 8, 8, 8, 8, 9, 9, 9, 10, 11, 12, 13, 14, 14, 14,
    14, 14, 14, 14, 14, 14)])


def _mark(tag: str, attributes: str) -> int:
    """1 if the element says that it holds the main text, -1 if other matter, else 0."""
    found = 1 if tag in MAIN_TAGS else -1 if tag in OTHER_TAGS else 0
    if attributes and found >= 0:
        for values in _NAMES.findall(attributes):
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(values)).lower()))
            if words & OTHER_WORDS:
                return -1
            if words & MAIN_WORDS:
                found = 1
    return found


def read_page(html: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, list[str]]], list[int]]:
    """The page's nodes as (parent, tag, mark), its runs of text as (node, parts), and linked characters by node."""
    nodes, runs, linked = [(-1, 0, 0)], [(0, [])], [0]
    stack, at, link = [0], 0, False
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            text = html[at:m.start()]
            runs[-1][1].append(text)
            if link:
                linked[stack[-1]] += len(text)
        at = m.end()
        tag = (m["tag"] or m["tag_"] or "").lower()
        end = m["end"] or m["end_"]
        if tag == "a":
            link = not end
        elif tag in ("br", "hr"):
            runs[-1][1].append(" ")
        elif tag in _TAG:
            number = _TAG[tag]
            if end:
                for i in range(len(stack) - 1, 0, -1):
                    if nodes[stack[i]][1] == number:
                        del stack[i:]
                        break
            else:
                top = BLOCKS[nodes[stack[-1]][1]]
                if top == "p" and tag in _CLOSES_P:
                    stack.pop()
                elif tag in _KEPT_OPEN:                       # an open item of the same list ends here
                    for i in range(len(stack) - 1, 0, -1):
                        name = BLOCKS[nodes[stack[i]][1]]
                        if name in _KEPT_OPEN[tag]:
                            break
                        if name == tag or {name, tag} in ({"td", "th"}, {"dt", "dd"}):
                            del stack[i:]
                            break
                nodes.append((stack[-1], number, _mark(tag, m["more"] or m["more_"])))
                linked.append(0)
                stack.append(len(nodes) - 1)
            runs.append((stack[-1], []))
    runs[-1][1].append(html[at:])
    return nodes, runs, linked


def features(pages: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps of eleven features for every node, each node's parent, and where each page begins.

    Element and its parent's, own mark and the nearest one above, depth, text in the subtree,
    characters per node there, share of linked characters, siblings, place among them, and the
    subtree's share of the page.
    """
    cuts = np.concatenate([[0], np.cumsum([len(p[0]) for p in pages])])
    flat = np.array([n for p in pages for n in p[0]], np.int64).reshape(-1, 3)
    page = np.repeat(np.arange(len(pages)), np.diff(cuts))
    parent = np.where(flat[:, 0] < 0, -1, flat[:, 0] + cuts[page])
    text, links = np.zeros(len(flat)), np.array([x for p in pages for x in p[2]], float)
    for low, (_, runs, _) in zip(cuts, pages):
        for node, parts in runs:
            text[low + node] += sum(map(len, parts))
    size, up, marks = np.ones(len(flat)), parent.tolist(), flat[:, 2].tolist()
    depth, above, children, place = ([0] * len(flat) for _ in range(4))
    for i, p in enumerate(up):                               # parents stand before their children
        if p >= 0:
            depth[i], above[i] = depth[p] + 1, marks[p] if marks[p] and above[p] >= 0 else above[p]
            place[i] = children[p]
            children[p] += 1
    level = np.array(depth)
    for d in range(level.max(initial=0), 0, -1):
        some = np.flatnonzero(level == d)
        for total in (text, links, size):
            np.add.at(total, parent[some], total[some])
    over = np.maximum(parent, 0)
    number = np.array(children)[over]
    columns = [_KIND[flat[:, 1]], _KIND[flat[over, 1]], flat[:, 2] + 1, np.array(above) + 1, level, np.log2(text + 1),
               1.5 * np.log2(text / size + 1), links / np.maximum(text, 1) * 15, np.log2(number + 1) * 2,
               np.array(place) / np.maximum(number, 1) * 15, text / np.maximum(text[cuts[page]], 1) * 15]
    return np.clip(np.stack(columns, axis=1), 0, STEPS - 1).astype(np.int64), parent, cuts


def decode(odds: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Whether each node belongs to the main text, so that no choice contradicts another.

    Below a node of the main text, a part may be left out, but then with all that it holds.
    Nodes outside may still hold the main text. Of all such choices, the likeliest is taken.
    """
    yes, no = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    inside, outside, dropped = yes.tolist(), no.tolist(), no.tolist()
    up = parent.tolist()
    for i in range(len(up) - 1, -1, -1):
        p = up[i]
        if p >= 0:
            inside[p] += max(inside[i], dropped[i])
            outside[p] += max(inside[i], outside[i])
            dropped[p] += dropped[i]
    state = [0] * len(up)                                    # 0 outside, 1 inside, 2 dropped
    for i, p in enumerate(up):
        if p >= 0 and state[p]:
            state[i] = 1 if state[p] == 1 and inside[i] >= dropped[i] else 2
        else:
            state[i] = int(inside[i] > outside[i])
    return np.array(state) == 1


def _read(batch: list[str | None]) -> list:
    return [read_page(html or "") for html in batch]


def learn_nodes(pages: DataFrame, most: int = 1_500) -> BoostedTrees:
    """Fits the trees to the nodes of at most about ``most`` different pages that mark parts of their text.

    A node is an example of the main text if the nearest mark at or above it says so and none
    above says otherwise. In every second copy of the examples the marks are hidden, so that
    the trees also learn from structure, for pages that mark nothing.
    """
    total = pages.count()
    share = int(min(1.0, most / max(total, 1)) * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _, _ = features(_read(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_pydict({"x": pa.array(x.tolist(), pa.list_(pa.int32()))})

    rows = pages.where(F.expr(f"html is not null and pmod(xxhash64(html, 'sample'), {1 << 30}) < {share}")) \
        .select("html").distinct().mapInArrow(run, "x array<int>").toArrow().combine_chunks()
    if not rows.num_rows:
        return BoostedTrees()
    x = np.asarray(rows["x"].combine_chunks().flatten()).reshape(rows.num_rows, -1).astype(np.int64)
    label = np.where((x[:, 2] == 0) | (x[:, 3] == 0), 0, np.where((x[:, 2] == 2) | (x[:, 3] == 2), 1, -1))
    x, label = x[label >= 0], label[label >= 0]
    hidden = x[1::2].copy()
    hidden[:, 2:4] = 1
    hidden[:, :2] = np.where(np.isin(hidden[:, :2], (2, 9, 10, 11, 12, 13, 14)), 3, hidden[:, :2])
    return BoostedTrees.fit(np.concatenate([x, hidden]), np.concatenate([label, label[1::2]]).astype(float))


def main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """The main text of every whole page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space within a block becomes one blank, and blocks
    are joined by one. Null and empty pages, and pages without a main text, have an empty text.
    One row for each input row; other columns are ignored.
    """
    def texts(html: list[str | None]) -> list[str]:
        read = _read(html)
        x, parent, cuts = features(read)
        kept = decode(model.raw(x), parent)
        out = []
        for low, (_, runs, _) in zip(cuts, read):
            text = " ".join(["".join(parts) for node, parts in runs if kept[low + node]])
            out.append(" ".join((unescape(text) if "&" in text else text).split()))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found = texts(part.column(2).to_pylist())
                yield pa.RecordBatch.from_pydict({"page_id": part.column(0), "url": part.column(1), "text": pa.array(found, pa.string()),
                                                  "n_chars": pa.array(map(len, found), pa.int64())})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html") \
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")
