"""Main text of web pages from a tree-structured graphical model.

Every block element and every run of text of a page is a node that is either part
of the article or not. A node's own features (tag, class words, length, share of
links) speak for one or the other, and a potential between parent and child ties
their labels together. Sum-product messages, up from the leaves and down from the
root, give the exact probability of each node given the whole page.

The weights are fitted to labelled pages by gradient ascent on their likelihood,
whose gradient needs the same messages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.labelled_pages import labelled_pages
from aquifer.session import table_path

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Za-z][a-z]*")
#: Elements whose content is no text of the page.
_RAW = {"script", "style", "template", "textarea", "title", "noscript", "iframe", "svg", "select", "button", "object"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "col", "area", "base", "embed", "track", "param"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img",
}
#: Open elements that a new element of the same group ends.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"},
         "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}


class Node(NamedTuple):
    """A block element or a run of text: its parent's number, features, text and label."""

    parent: int
    features: list[str]
    text: str | None
    label: bool


class TextModel(NamedTuple):
    """Log-odds of each feature, and scores of equal labels for a child in and out of the article."""

    weights: dict[str, float]
    together: tuple[float, float]


def parse(page: str) -> list[Node]:
    """Nodes of a page in order; a parent comes before its children."""
    nodes = [Node(-1, ["root"], None, False)]
    open_tags, open_nodes, labels = ["root"], [0], [False]
    pieces: list[str] = []
    linked = linked_from = links = 0
    unclosed: set[str] = set()
    still_open = Counter()

    def close() -> str:
        still_open[open_tags[-1]] -= 1
        open_nodes.pop(), labels.pop()
        return open_tags.pop()

    def flush() -> None:
        nonlocal linked, linked_from
        raw = "".join(pieces)
        if links:
            linked += len(raw) - linked_from
        text = " ".join(html.unescape(raw).split())
        if text:
            nodes.append(Node(open_nodes[-1], _text_features(text, linked / len(raw), open_tags[-1]), text, labels[-1]))
        pieces.clear()
        linked = linked_from = 0

    at, size = 0, len(page)
    last = page.rfind(">") + 1  # no tag ends behind it, so nothing is searched there
    while at < size:
        match = _TAG.search(page, at, last)
        if match is None:
            pieces.append(page[at:].partition("<!--")[0])
            break
        if match.start() > at:
            pieces.append(page[at : match.start()])
        at = match.end()
        name = match[2] or match[5]
        if name is None:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                break
            continue
        name, closing = name.lower(), match[1] or match[4]
        if name in _INLINE:
            if name == "a":
                now = sum(map(len, pieces))
                if closing and links:
                    linked += now - linked_from
                    links = 0
                elif not closing and not links:
                    linked_from, links = now, 1
            elif name == "br":
                pieces.append(" ")
            continue
        if name == "head":  # its end tag may be left out; what it may hold has no text of the page anyway
            continue
        if name in _RAW and not closing:
            if name in unclosed or (name == "svg" and (match[3] or match[6] or "").endswith("/")):
                continue
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at, last)
            if end:
                at = end.end()
            elif name in ("script", "style"):
                at = size
            else:
                unclosed.add(name)
            continue
        flush()
        if closing:
            if still_open[name] > 0:
                while close() != name:
                    pass
            continue
        if name in _VOID:
            continue
        ends = _ENDS.get(name, {"p"})
        while open_tags[-1] in ends:
            close()
        attributes = match[3] or match[6] or ""
        label = "data-rest" not in attributes and (labels[-1] or "data-main" in attributes)
        features = ["<" + name]
        if "=" in attributes:
            named = [a or b or c for a, b, c in _ATTRIBUTE.findall(attributes)]
            features += {"." + word.lower() for value in named for word in _WORD.findall(value)}
        nodes.append(Node(open_nodes[-1], features, None, label))
        open_tags.append(name)
        still_open[name] += 1
        open_nodes.append(len(nodes) - 1)
        labels.append(label)
    flush()
    return nodes


def _text_features(text: str, linked: float, tag: str) -> list[str]:
    """Length, share of linked text, ending and enclosing tag of a run of text."""
    return [
        "text", f"length {min(len(text).bit_length(), 10)}", f"links {math.ceil(3 * linked)}",
        "sentence" if text[-1] in ".!?:…。\"" else "label", "in " + tag,
    ]


def _message(odds: float, together: tuple[float, float]) -> float:
    """Log-odds that a node's neighbour gets from it over their common potential."""
    inside, outside = together
    odds = min(max(odds, -50.0), 50.0)
    return math.log((math.exp(odds + inside) + 1) / (math.exp(odds) + math.exp(outside)))


def beliefs(nodes: list[Node], model: TextModel) -> tuple[list[float], list[float], list[float]]:
    """Log-odds of every node given the page; then those below it alone, and those from its parent."""
    weights, together = model
    below = [sum(map(weights.get, node.features, repeat(0.0))) for node in nodes]
    up = [0.0] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        up[k] = _message(below[k], together)
        below[nodes[k].parent] += up[k]
    total, above = below[:], [0.0] * len(nodes)
    for k in range(1, len(nodes)):
        parent = nodes[k].parent
        above[k] = total[parent] - up[k]
        total[k] += _message(above[k], together)
    return total, below, above



def fit(pages: Iterable[str], passes: int = 200, rate: float = 0.3, penalty: float = 3e-5) -> TextModel:
    """Fit a model to pages whose elements carry the labels ``data-main`` and ``data-rest``."""
    trees = [parse(page) for page in pages]
    weights: dict[str, float] = defaultdict(float)
    size: dict[str, float] = defaultdict(lambda: 1e-6)
    inside = outside = 1.0
    count = sum(map(len, trees))
    for _ in range(passes):
        slope: dict[str, float] = defaultdict(float)
        model = TextModel(weights, (inside, outside))
        ties = [0.0, 0.0]
        for nodes in trees:
            total, below, above = beliefs(nodes, model)
            for k, node in enumerate(nodes):
                miss = node.label - _chance(total[k])
                for feature in node.features:
                    slope[feature] += miss
                if k:
                    both, neither = _agreement(below[k], above[k], model.together)
                    parent = nodes[node.parent].label
                    ties[0] += (node.label and parent) - both
                    ties[1] += (not node.label and not parent) - neither
        for feature, value in slope.items():
            value = value / count - penalty * weights[feature]
            size[feature] += value * value
            weights[feature] += rate * value / math.sqrt(size[feature])
        inside += rate * ties[0] / count
        outside += rate * ties[1] / count
    return TextModel(dict(weights), (inside, outside))


def _chance(odds: float) -> float:
    return 1 / (1 + math.exp(-min(max(odds, -50.0), 50.0)))


def _agreement(child: float, parent: float, together: tuple[float, float]) -> tuple[float, float]:
    """Probability that child and parent are both in the article, and that both are not."""
    both, neither = math.exp(child + parent + together[0]), math.exp(together[1])
    total = both + neither + math.exp(child) + math.exp(parent)
    return both / total, neither / total


def main_text(page: str, model: TextModel) -> str:
    """Runs of text that more likely than not belong to the article, one per line."""
    nodes = parse(page)
    odds, _, _ = beliefs(nodes, model)
    return "\n".join(node.text for node, value in zip(nodes, odds) if node.text and value >= 0)


def extract_main_text(pages: DataFrame, model: TextModel) -> DataFrame:
    """Columns ``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    The whole of ``html`` is read. A null or empty page, and one without an article, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))

    def extract(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page, shared.value) if page else "" for page in part.column("html").to_pylist()]
                yield pa.record_batch(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the table ``pages``."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")), fit(labelled_pages()))
