"""Main text of web pages from shallow features of flat text blocks.

A page is cut into blocks at its block-level tags.  A small decision tree looks
at each block's word count and link density, those of its two neighbours, and
what kind of element encloses it.  The tree is grown from the labelled blocks in
``LABELLED_BLOCKS`` whenever it is needed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Labelled blocks: enclosing element (-1 page furniture, 0 unknown, 1 article), heading (0/1),
#: words and link share, the same of the block before and after, and the label (1 main text).
LABELLED_BLOCKS = """
-1 0   1 1.0   0 0.0   1 1.0 0
-1 0   1 1.0   1 1.0   1 1.0 0
-1 0   2 1.0   1 1.0   9 0.0 0
-1 0   9 0.0   1 1.0   8 0.0 0
-1 0  60 0.0   1 1.0   9 0.0 0
-1 0  25 0.1  40 0.0   0 0.0 0
-1 0  12 0.0   3 0.0   0 0.0 0
-1 0   7 0.0  80 0.0  90 0.0 0
-1 1   4 0.0  70 0.0   0 0.0 0
-1 0  35 0.0  50 0.0  45 0.0 0
-1 0  20 0.0   1 1.0  60 0.0 0
-1 0  45 0.0  60 0.0  70 0.0 0
-1 1  80 0.0  90 0.0   8 0.0 0
-1 0   3 0.0  50 0.0  60 0.0 0
-1 0  14 0.0  30 0.0  25 0.0 0
 0 0   1 1.0   0 0.0   1 1.0 0
 0 0   1 1.0   1 1.0   2 1.0 0
 0 0   3 1.0   2 1.0  40 0.0 0
 0 0  12 0.8  60 0.0  10 0.9 0
 0 0  30 0.7   3 1.0   4 1.0 0
 0 0   4 0.0   1 1.0   2 1.0 0
 0 0   6 0.0   3 1.0   5 0.0 0
 0 0   5 0.0   4 0.0   3 1.0 0
 0 0   7 0.3   5 1.0   0 0.0 0
 0 0   8 0.0   2 0.5   0 0.0 0
 0 1   7 0.0   3 1.0  60 0.0 1
 0 1   5 0.0  60 0.0  70 0.0 1
 0 0  60 0.0   7 0.0  80 0.0 1
 0 0  35 0.1  80 0.0   6 0.0 1
 0 0  25 0.0   4 0.0  30 0.0 1
 0 0   9 0.0  50 0.0  60 0.0 1
 0 0   4 0.0  45 0.0  35 0.0 1
 0 0  18 0.0  40 0.0   3 1.0 1
 1 1   8 0.0   9 0.0  50 0.0 1
 1 1   3 0.0   2 0.0   4 0.0 1
 0 0  41 0.0   3 0.0   2 0.0 1
 0 0  60 0.1   1 1.0   1 1.0 1
 0 0  30 0.0   2 1.0   0 0.0 1
 0 0  28 0.1   6 0.0   4 0.0 1
 1 0   5 0.0   8 0.0   0 0.0 1
 1 0   1 0.0  40 0.0   1 0.0 1
 1 0   1 0.0   1 0.0  60 0.0 1
 1 0  90 0.0   8 0.0  70 0.0 1
 1 0  45 0.2  90 0.0  12 0.0 1
 1 0  20 0.0  45 0.2   9 0.0 1
 1 0  16 0.4  60 0.0  50 0.0 1
 1 0   3 1.0  50 0.0   3 1.0 0
 1 0   2 1.0   3 1.0   9 0.0 0
 1 0   6 0.9  40 0.0   5 1.0 0
 1 0   1 0.0   1 0.0   0 0.0 1
 1 0  12 0.0   3 0.0   9 0.0 1
 1 0  30 0.0   2 0.0   4 0.0 1
 1 0   6 0.0   5 0.0   9 0.0 1
 1 0  70 0.0   1 0.0   8 0.0 1
 1 0  15 0.1   4 0.0   6 0.0 1
 1 0   3 0.0   9 0.0   9 0.0 1
 1 1   9 0.0   9 0.0   9 0.0 1
 1 0  50 0.3   1 1.0   5 0.0 1
"""

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|select|button|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^>]*>", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_FURNITURE = frozenset("nav footer aside form menu dialog".split())
_NAMES = re.compile(r"ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget", re.I)
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
#: First parts of class names that tell what lies inside or beside an element, such as ``has-sidebar``.
_ABOUT = frozenset("has hide no show with without".split())
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without content, which have no end tag.
_VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
#: Tags that end an open paragraph, and elements whose content ends nothing outside them.
_ENDS_P = _HEADING | frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp".split())
_SCOPE = frozenset("applet caption marquee object table td th".split())
_ITEM_SCOPE = (_ENDS_P | _SCOPE) - {"address", "div", "p"}
_ROW = frozenset("caption colgroup td th tr".split())
_ROWS = _ROW | {"tbody", "tfoot", "thead"}
_TABLE = frozenset(["table"])
#: Open elements that a start tag ends when their own end tag was left out, and where the search for them stops.
_IMPLIED = {
    "li": (frozenset(["li"]), _ITEM_SCOPE),
    **dict.fromkeys(["dd", "dt"], (frozenset(["dd", "dt"]), _ITEM_SCOPE)),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), _TABLE)),
    "tr": (_ROW, _TABLE),
    **dict.fromkeys(["tbody", "tfoot", "thead"], (_ROWS, _TABLE)),
}
_PARAGRAPH = frozenset(["p"]), _SCOPE


def _is_furniture(attributes: str) -> bool:
    """Whether a class, id or role names page furniture, such as ``site-footer``."""
    names = (re.split("[-_]+", name) for value in _ATTRIBUTE.findall(attributes) for name in value.strip("\"'").split())
    return any(parts[0].lower() not in _ABOUT and any(map(_NAMES.fullmatch, parts)) for parts in names)


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    words: int
    links: float
    heading: bool
    place: int


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold any text, in order.

    Scripts, styles, comments and form controls are left out.  Character
    references are decoded, and white space counts as one space.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    inside: list[tuple] = [("", 0, False)]  # open elements: name, place of their text, whether in an article
    opened: Counter[str] = Counter()
    linked, anchor, heading, at = 0, False, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append(Block(text, words, min(linked / words, 1.0), heading, inside[-1][1]))
        parts.clear()
        linked = 0

    def end(names: frozenset[str], scope: frozenset[str]) -> None:
        """End the outermost open element of these names that is met before one of ``scope``."""
        if not any(opened[name] for name in names):
            return
        found = None
        for i in range(len(inside) - 1, 0, -1):
            if inside[i][0] in names:
                found = i
            elif inside[i][0] in scope:
                break
        if found:
            leave(found)

    def leave(i: int) -> None:
        opened.subtract(name for name, _, _ in inside[i:])
        del inside[i:]

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            text = page[at : tag.start()]
            parts.append(text)
            if anchor:
                linked += len(text.split())
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            anchor = not tag[2]
        if name == "br":
            parts.append(" ")
        if not name or name in _INLINE:
            continue
        close()
        anchor = False
        if name in _HEADING:
            heading = not tag[2]
        if tag[2]:
            if opened[name]:
                leave(next(i for i in range(len(inside) - 1, 0, -1) if inside[i][0] == name))
            continue
        if name in _IMPLIED:
            end(*_IMPLIED[name])
        if name in _ENDS_P:
            end(*_PARAGRAPH)
        if name in _VOID:
            continue
        _, place, article = inside[-1]
        if name in _FURNITURE or (name == "header" and not article) or (name not in ("html", "head", "body", "article", "main") and "=" in tag[4] and _is_furniture(tag[4])):
            place = -1
        elif name in ("article", "main"):
            place, article = place or 1, True
        inside.append((name, place, article))
        opened[name] += 1
    if at < len(page):
        parts.append(page[at:])
    close()
    return blocks


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree by Gini impurity: (column, bound, tree up to the bound, tree above it), or a label."""
    if depth == 0 or labels.min() == labels.max():
        return int(labels.mean() >= 0.5)
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for bound in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= bound
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, float(bound), low
    if best is None:
        return int(labels.mean() >= 0.5)
    _, column, bound, low = best
    return column, bound, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def trained_tree() -> tuple | int:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str, tree: tuple | int) -> str:
    """The blocks that the tree takes for main text, one per line."""
    blocks = text_blocks(page)
    edge = Block("", 0, 0.0, False, 0)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge], strict=False):
        features = (block.place, block.heading, block.words, block.links, before.words, before.links, after.words, after.links)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.  A null or empty page has the empty text."""

    def extract(batches):
        tree = trained_tree()
        for batch in batches:
            for at in range(0, len(batch), 256):
                texts = [main_text(page or "", tree) for page in batch.column(2).slice(at, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(at, 256) for i in (0, 1)), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def extract_main_text_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_main_text(spark.read.parquet(f"{corpus_dir}/pages.parquet"))
