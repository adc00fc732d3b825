"""The main text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its
word count and link density, those of its neighbours, and the kind of element
around it, and a small decision tree says whether it is part of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.text import slices

# Elements whose text runs on with the text around them.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text a reader never sees as prose.
HIDDEN = set("script style head title noscript template svg math iframe object select option textarea button datalist".split())
# Elements that leave the page's head open.
IN_HEAD = set("base link meta noscript script style template title".split())
# Elements around the article, and the words that mark such a place in a class or id.
AROUND = set("nav footer aside form menu dialog address".split())
AROUND_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer"
    " gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promotion recommended related replies respond share sharing sidebar"
    " signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Those of them whose places hold articles of other people or other pages.
OTHERS_WORDS = set("comment comments disqus promo promotion recommended related replies respond sponsor sponsored widget".split())
# Names that tell how the parts of a page are arranged, as "has-sidebar" and "sidebar-layout" do, and not what an element is.
ARRANGED = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]\S*|\S*[a-z]-layout(?!\S)")
TAG_OPENS = re.compile(r"<[A-Za-z/!?]")
# Counts more than any number of marked elements around a place.
FIRM = 1 << 20

# Blocks labelled by hand: 1 for article text; words and link density (%) of the
# block, of the one before and of the one after; whether an element around it
# belongs to the page's frame; and 2 inside an article element, 1 on a page
# without one, 0 elsewhere on a page that has one.
LABELLED_BLOCKS = """
1  12   0    3 100   84   0  0 2
1  84   0   12   0   61   0  0 2
1  61   4   84   0    2   0  0 2
1   2   0   61   4   45   0  0 2
1   1   0    2   0    3   0  0 2
1  45   0    2   0    8   0  0 2
1   5 100   45   0   30   0  0 2
1 240   1    5 100    9  20  0 2
1   3   0    9   0    0   0  0 2
1  30   0    0   0    0   0  0 2
1   2   0    1 100    0   0  0 2
1  10  50    4   0    6   0  0 2
1 110   0   90   0    7  50  0 2
1  47   0    1   0    1   0  0 2
1   6   0  130   0    5   0  0 2
1  15  20   12   0   10   0  0 2
1  70   0    6 100    3 100  0 2
1   4 100   60   0   52   0  0 2
1   8 100    0   0   40   0  0 2
1   2   0    1   0    0   0  0 2
1   2   0    0   0    2   0  0 2
1   4   0    3 100   50   0  0 2
1   1   0    1   0    3 100  0 2
1   2   0   30   0    2 100  0 2
1   9   0    4   0    1 100  0 2
1  14   0   60   0    1 100  0 2
1  40   0   25   0    2 100  0 2
0   1 100   12   0    1 100  0 2
0   1 100   36   0    1 100  0 2
0   3 100   80   0    4 100  0 2
0   6 100    0   0    5 100  0 2
0   1 100    1 100    1 100  0 2
0   1 100    1 100   40   0  0 2
0   2 100    5   0    3 100  0 2
0   3 100    2 100    4 100  0 2
0   4 100    4 100    4 100  0 2
0   4 100    5 100   55   0  0 2
0   2 100    3 100    0   0  0 2
1  25   0    3   0    2   0  0 2
0   1 100    0   0    1 100  1 0
0   2 100    1 100    2 100  1 0
0   9   0    1 100   12   0  1 0
0  38   0    1 100   12   0  1 0
0  11   0   33   0    0   0  1 0
0  52   6   33   0    0   0  1 0
0   8   0  120   0   14  50  1 2
0  26   0  120   0   31   0  1 2
0  70   0   26   0   18   0  1 2
0   4 100   66   0    5 100  1 2
0  90   0   60   0   75   0  1 2
0   3   0   45   0   60   0  1 2
0 130   0    5   0   44   0  1 0
0  22  30   24   0   80   0  1 0
0  15   0    2 100    9   0  0 0
0   6   0    0   0    2 100  0 0
0  34   0   90   0    5 100  0 0
0   3 100    3 100    4 100  0 0
0  60   0   12   0   44   0  0 0
0   2   0   50   0   70   0  0 0
1  72   0    9   0   55   0  0 1
1  55   3   72   0   48   0  0 1
1  48   0   55   3    6   0  0 1
1  19   0   48   0   64   0  0 1
1   7   0   48   0   64   0  0 1
1  33   9   40   0   28   0  0 1
1   9   0    2 100   72   0  0 1
1 150   2    3 100    4 100  0 1
1  16   0    6  20   25   0  0 1
0   1 100    0   0    2 100  0 1
0   2 100    1 100    2 100  0 1
0   3 100    2 100    9   0  0 1
0  10  80   48   0    4 100  0 1
0  14  60    3 100    3 100  0 1
1   2   0    0   0   72   0  0 1
1   2   0    3 100   64   0  0 1
1   2   0    2 100    2   0  0 1
1   2   0    0   0    2   0  0 1
1   2   0    2   0    0   0  0 1
1   3   0   55   0   61   0  0 1
1   1   0   48   0   22   0  0 1
1   5   0    2   0   90   0  0 1
1   6   0   80   0    0   0  0 1
1   4   0   35   0    3 100  0 1
0   5   0    4 100    3 100  0 1
0   1   0    2 100    2 100  0 1
0   2   0    1 100    1 100  0 1
0   6  50    5   0    0   0  0 1
0  44   0   60   0    5   0  1 1
0  90   2   44   0   30   0  1 1
0   2 100   90   2    1 100  1 1
"""


class _Blocks(HTMLParser):
    """Collects (text, words in links, frame, in article, wrappers) block by
    block.  An article inside elements that only their names mark as frame may
    be the page's own in a layout wrapper: ``wrappers`` counts these elements,
    and ``frame`` starts anew in it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool, int, bool]] = []
        # How many of each are open: block elements, and inline ones inside each of them.
        self.blocks_open: Counter[str] = Counter()
        self.inline_open: list[Counter[str]] = [Counter()]
        self.state = (False, 0, False, 0, False)
        self.blocks: list[tuple[str, int, bool, bool, int]] = []
        self.has_article = False
        self.text: list[str] = []
        self.linked: list[str] = []

    def _end_block(self) -> None:
        if self.text:
            if words := "".join(self.text).split():
                self.blocks.append((" ".join(words), len("".join(self.linked).split()), self.state[1] > 0, self.state[2], self.state[3]))
            self.text, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")
        if tag not in INLINE:
            self._end_block()
        if tag in EMPTY:
            return
        hidden, frame, article, wrappers, link = self.state
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        marks = set(re.split(r"[^a-z]+", ARRANGED.sub(" ", " ".join(named.values()).lower()))) if named else set()
        if tag in ("html", "body", "article", "main"):
            marks = set()
        if tag in AROUND or tag == "header" and not article or marks & OTHERS_WORDS:
            frame += FIRM
        elif marks & AROUND_WORDS:
            frame += 1
        if tag in ("article", "main") and not article:
            article = True
            if frame < FIRM:
                # A page has one main element, so what is around it is layout.
                wrappers, frame = frame if tag == "article" else 0, 0
                self.has_article |= not wrappers
        self.open.append((tag, *self.state))
        if tag in INLINE:
            self.inline_open[-1][tag] += 1
        else:
            self.blocks_open[tag] += 1
            self.inline_open.append(Counter())
        self.state = (hidden or tag in HIDDEN or "hidden" in named, frame, article, wrappers, link or tag == "a")

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        # An inline element ends only inside the block that it began in.
        if not (self.inline_open[-1] if tag in INLINE else self.blocks_open)[tag]:
            return
        closed = ""
        while closed != tag:
            closed, *state = self.open.pop()
            if closed in INLINE:
                self.inline_open[-1][closed] -= 1
            else:
                self.blocks_open[closed] -= 1
                self.inline_open.pop()
        self.state = tuple(state)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.state[0]:
            self.text.append(data)
            self.linked.append(data if self.state[4] else " ")


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The texts of a page's blocks, and a row of features for each, in the
    order of ``LABELLED_BLOCKS``."""
    page = _Blocks()
    # A tag that is cut off at the end of the page is no text, nor is what follows it.
    closed = html.rfind(">") + 1
    page.feed(html[:closed] + TAG_OPENS.split(html[closed:], maxsplit=1)[0])
    page.close()
    page._end_block()
    if not page.blocks:
        return [], np.zeros((0, 8))
    words = np.array([b[0].count(" ") + 1 for b in page.blocks])
    density = 100 * np.minimum(np.array([b[1] for b in page.blocks]) / words, 1)
    own = np.column_stack([words, density])
    edge = np.zeros((1, 2))
    place = [2 if b[3] else 0 if page.has_article else 1 for b in page.blocks]
    frame, wrappers = (np.array([b[i] for b in page.blocks], int) for i in (2, 4))
    # Wrapped articles are the page's own if it has no other and they hold most of its text; those in more wrappers stand in a part of the layout.
    inner = (frame == 0) & (wrappers == wrappers[wrappers > 0].min(initial=FIRM))
    if page.has_article or words[inner].sum() <= words[(frame == 0) & (wrappers == 0)].sum():
        inner[:] = False
    frame[(wrappers > 0) & ~inner] = 1
    return [b[0] for b in page.blocks], np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.column_stack([frame, place])])


@dataclass(frozen=True)
class Tree:
    """A decision: ``feature < limit`` goes to ``low``, the rest to ``high``;
    a leaf has only ``share``, of article blocks."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.share)
        below = rows[:, self.feature] < self.limit
        out = np.empty(len(rows))
        out[below], out[~below] = self.low.predict(rows[below]), self.high.predict(rows[~below])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """Split at the feature and limit that leave the purest halves (Gini)."""
    best = (len(labels) * labels.mean() * (1 - labels.mean()) - 1e-9, -1, 0.0)
    for feature in range(rows.shape[1]) if depth else ():
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < limit
            impure = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[below], labels[~below]))
            best = min(best, (impure, feature, float(limit)))
    _, feature, limit = best
    if feature < 0:
        return Tree(float(labels.mean()))
    below = rows[:, feature] < limit
    return Tree(float(labels.mean()), feature, limit, grow(rows[below], labels[below], depth - 1), grow(rows[~below], labels[~below], depth - 1))


@lru_cache(4)
def block_tree(labelled: str = LABELLED_BLOCKS) -> Tree:
    table = np.array([line.split() for line in labelled.strip().splitlines()], float)
    return grow(table[:, 1:], table[:, 0])


def main_text(html: str, tree: Tree) -> str:
    blocks, rows = text_blocks(html)
    return " ".join(text for text, share in zip(blocks, tree.predict(rows)) if share >= 0.5)


def extract(pages: DataFrame, html: str = "html", labelled: str = LABELLED_BLOCKS) -> DataFrame:
    """The pages with ``text``, the article's blocks in page order joined by
    one space, instead of the html column; an existing ``text`` is replaced.

    Character references are decoded and white space inside a block becomes
    one space.  Null, empty or textless html gives an empty text.  Unclosed
    and stray tags are taken as browsers do, near enough.
    """
    names = [c for c in pages.columns if c not in (html, "text")]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = block_tree(labelled)
        for rows, data, offsets in slices(batches, "html"):
            raw, ends = data.tobytes(), offsets.tolist()
            texts = [main_text(raw[a:b].decode("utf-8", "replace"), tree) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("rest"), pa.array(texts, pa.string())], ["rest", "text"])

    rows = pages.select(F.struct(*names, F.lit(0).alias("_")).alias("rest"), F.col(html).cast("string").alias("html"))
    done = rows.mapInArrow(of_batches, f"rest {rows.schema['rest'].dataType.simpleString()}, text string")
    return done.select(*[F.col("rest")[c].alias(c) for c in names], "text")
