"""Main text of web pages: flat blocks of text, kept or dropped by a small decision tree.

A page is cut at block-level tags.  The tree sees a block's word count and link density, those of its neighbours,
and whether the markup around it names an article or page furniture.  It is trained on a small table of labelled blocks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What follows a tag's name; a quote opens a value only right after the equals sign.
_attributes = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
#: Comments, elements whose content is never text, and tags.  An unclosed comment or element runs to the page's end.
_token = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{_attributes}(?<=/)>"
    rf"|<(?P<raw>script|style|noscript|template|title|textarea|select|iframe|svg|object|button)\b{_attributes}>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>{_attributes})>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_inline = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
_holders = frozenset("""article aside details dialog div figure footer form header main menu nav ol section table
    ul""".split())
_furniture_tags = frozenset("aside dialog footer form menu nav".split())
_names = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_furniture_names = re.compile(
    r"(?<![a-z])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer"
    r"|form|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related"
    r"|repl(?:y|ies)|search|share|sharing|sidebar|signup|site-?header|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE)
_space = re.compile(r"\s+")

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "furniture")

#: Labelled blocks, made up for training: the features above (links: share of a block's words that are in links;
#: article and furniture: what the markup around the block names), then whether the block belongs to the main text.
LABELLED_BLOCKS = (
    # Articles marked as such: all blocks count, short ones and lists of links as well.
    (9, 0, 0, 0, 80, 0, 1, 0, 1), (80, 0, 9, 0, 45, 0, 1, 0, 1), (45, .05, 80, 0, 1, 0, 1, 0, 1), (1, 0, 45, .05, 60, 0, 1, 0, 1),
    (60, 0, 1, 0, 12, 1, 1, 0, 1), (12, 1, 60, 0, 3, 1, 1, 0, 1), (3, 1, 12, 1, 0, 0, 1, 0, 1), (2, 0, 0, 0, 0, 0, 1, 0, 1),
    (200, .02, 4, 0, 30, 0, 1, 0, 1), (30, 0, 200, .02, 8, 1, 1, 0, 1), (5, 0, 12, 1, 6, 0, 1, 0, 1), (1, 1, 30, 0, 25, 0, 1, 0, 1),
    (3, 0, 1, 1, 3, 0, 1, 0, 1), (5, 0, 2, 1, 3, 1, 1, 0, 1), (2, 1, 2, 1, 2, 1, 1, 0, 1), (6, .6, 4, 1, 0, 0, 1, 0, 1),
    (40, .7, 3, 1, 9, 1, 1, 0, 1), (2, 0, 3, 1, 5, 0, 1, 0, 1), (4, 0, 1, 1, 0, 0, 1, 0, 1), (30, .9, 2, 1, 4, 1, 1, 0, 1),
    # Furniture, outside and inside articles, whatever its length.
    (1, 1, 0, 0, 1, 1, 0, 1, 0), (1, 1, 1, 1, 1, 1, 0, 1, 0), (8, 0, 1, 1, 9, 0, 0, 1, 0), (60, 0, 2, 1, 20, 0, 0, 1, 0),
    (120, 0, 50, 0, 40, 0, 0, 1, 0), (12, .2, 60, 0, 0, 0, 0, 1, 0), (25, 0, 45, 0, 70, 0, 1, 1, 0), (4, 1, 70, 0, 30, 0, 1, 1, 0),
    (90, 0, 40, 0, 35, 0, 1, 1, 0), (15, .5, 80, 0, 2, 1, 1, 1, 0), (2, 0, 30, 0, 2, 0, 0, 1, 0), (35, .1, 25, 0, 28, 0, 0, 1, 0),
    # Pages that mark neither: running text and short blocks beside it count; links and stray lines do not.
    (70, 0, 8, 0, 65, .03, 0, 0, 1), (65, .03, 70, 0, 40, 0, 0, 0, 1), (40, 0, 65, .03, 14, 0, 0, 0, 1), (8, 0, 2, 1, 70, 0, 0, 0, 1),
    (14, 0, 40, 0, 50, 0, 0, 0, 1), (3, 0, 50, 0, 44, 0, 0, 0, 1), (25, 0, 0, 0, 0, 0, 0, 0, 1), (33, .1, 5, 1, 60, 0, 0, 0, 1),
    (2, 1, 0, 0, 2, 1, 0, 0, 0), (2, 1, 2, 1, 8, 0, 0, 0, 0), (6, 1, 3, 1, 5, 1, 0, 0, 0), (30, .9, 60, 0, 4, 1, 0, 0, 0),
    (4, 1, 55, 0, 6, .5, 0, 0, 0), (6, .5, 4, 1, 0, 0, 0, 0, 0), (3, 0, 2, 1, 2, 1, 0, 0, 0), (5, 0, 3, 1, 0, 0, 0, 0, 0),
    (40, .7, 3, 1, 9, 1, 0, 0, 0), (18, .8, 70, 0, 50, 0, 0, 0, 0),
)


class Node(NamedTuple):
    """A question (is ``feature`` at most ``most``?) with its two answers, or a leaf with ``keep``."""

    feature: int = -1
    most: float = 0.0
    yes: Node | None = None
    no: Node | None = None
    keep: bool = False


def grow(rows: np.ndarray, depth: int = 6) -> Node:
    """A decision tree over ``rows`` (features, then the label) by least Gini impurity."""
    label = rows[:, -1]
    best = (len(label) * label.mean() * (1 - label.mean()) - 1e-9, -1, 0.0)
    for feature in range(rows.shape[1] - 1) if depth else ():
        values = np.unique(rows[:, feature])
        for most in (values[1:] + values[:-1]) / 2:
            left = rows[:, feature] <= most
            score = sum(len(y) * y.mean() * (1 - y.mean()) for y in (label[left], label[~left]))
            if score < best[0] - 1e-12:
                best = (score, feature, float(most))
    if best[1] < 0:
        return Node(keep=bool(label.mean() >= 0.5))
    left = rows[:, best[1]] <= best[2]
    return Node(best[1], best[2], grow(rows[left], depth - 1), grow(rows[~left], depth - 1))


def blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text blocks in page order: text, words, words in links, in an article, in page furniture."""
    out, text, open_tags, link = [], [], [], False
    words = linked = at = 0

    def add(piece: str) -> None:
        nonlocal words, linked
        if piece:
            piece = html.unescape(piece)
            text.append(piece)
            n = len(piece.split())
            words, linked = words + n, linked + n * link

    def close() -> None:
        nonlocal words, linked
        if text and (whole := _space.sub(" ", "".join(text)).strip()):
            out.append((whole, words, linked, any(x[1] for x in open_tags), any(x[2] for x in open_tags)))
        text.clear()
        words = linked = 0

    for m in _token.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in _inline:
            if name == "a":
                link = not m["close"]
            elif name == "br":
                text.append(" ")
            continue
        close()
        link = False
        if name == "body":
            open_tags.clear()
        elif name in _holders or name == "head":
            if m["close"]:
                for k in range(len(open_tags) - 1, -1, -1):
                    if open_tags[k][0] == name:
                        del open_tags[k:]
                        break
            elif not m["rest"].endswith("/") or name == "head":
                named = " ".join("".join(x) for x in _names.findall(m["rest"])) if "=" in m["rest"] else ""
                article = name in ("article", "main")
                inside = any(x[1] for x in open_tags)
                open_tags.append((name, article, name in _furniture_tags or name == "head" or name == "header" and not inside
                                  or bool(named) and bool(_furniture_names.search(named))))
    add(page[at:])
    close()
    return out


def main_text(page: str, tree: Node) -> str:
    """Blocks that the tree keeps, one to a line."""
    found = blocks(page)
    sizes = [(0, 0.0), *((n, k / n if n else 0.0) for _, n, k, _, _ in found), (0, 0.0)]
    kept = []
    for i, (text, _, _, article, furniture) in enumerate(found):
        row, node = (*sizes[i + 1], *sizes[i], *sizes[i + 2], article, furniture), tree
        while node.yes:
            node = node.yes if row[node.feature] <= node.most else node.no
        if node.keep:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, labelled: tuple[tuple[float, ...], ...] = LABELLED_BLOCKS) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of the whole ``html`` and its code points ``n_chars``, for every row.

    Character references are decoded, white space in a block becomes one space, and blocks are joined by line breaks.
    A null or empty page, or one without main text, gives an empty text.
    """
    tree = grow(np.array(labelled, float))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "", tree) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long")))
