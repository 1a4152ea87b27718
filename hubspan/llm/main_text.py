"""Extract the main text of web pages with boosted trees over DOM nodes.

Every block element of a page is described by its place in the tree: text and link
density of its subtree, depth, attribute words, and how it compares with its
siblings. Boosted trees score how likely it is main text. Decoding then picks the
best labelling in which nothing below a dropped element is kept.

No labels are needed: the trees learn from pages' own markup. An ``article`` or
``main`` element, else the element with most paragraph text, shows what main text
looks like. For half of the pages all names are hidden from the features, so the
trees also learn to tell main text by its shape.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.llm.boosting import BoostedTrees, fit_trees
from hubspan.llm.frames import add_text_columns, text_bytes

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no text of the page.
SKIPPED = set("script style noscript template head title form button select textarea option svg iframe object".split())
#: All that can stand in a page's head; any other element ends a head left open.
HEAD_PARTS = set("base link meta title style script noscript template".split())
BLOCKS = set("html body main article section nav aside header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
             "thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary".split())
#: What an opening tag closes if still open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}} | {b: {"p"} for b in BLOCKS - {"li", "dt", "dd", "tr", "td", "th"}}
#: Words in tag names, classes, ids and roles that speak against and for main text.
ASIDE_WORDS = set("nav navigation menu header footer foot sidebar side aside ad ads advert adverts advertisement banner "
                  "cookie cookies consent notice notices alert promo sponsor sponsored share social related recommended "
                  "comment comments reply replies discussion disqus respond form search login newsletter subscribe "
                  "breadcrumb breadcrumbs pagination popup modal widget toolbar copyright legal".split())
MAIN_WORDS = set("article main content post entry story body text".split())
#: Pages that the trees learn on, at most about so many.
SAMPLE_PAGES = 2000


class PageTree(HTMLParser):
    """Block elements of a page in order, with their text runs."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words = ["page"], [-1], [set()]
        self.runs: list[tuple[int, int, str, bool]] = []  # element, block number, text, in a link
        self.open = [("page", 0)]  # tag, block element it stands for
        self.skipping = self.links = self.block = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self._close_from(len(self.open) - 1)
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        closes = CLOSED_BY.get(tag)
        if closes:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in closes:
                    self._close_from(i)
                    break
                if self.open[i][0] in BLOCKS:
                    break
        element = self.open[-1][1]
        if tag in BLOCKS:
            named = " ".join([tag, *(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop"))])
            self.tags.append(tag)
            self.parents.append(element)
            self.words.append(set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower())))
            element = len(self.tags) - 1
            self.block += 1
        self.skipping += tag in SKIPPED
        self.links += tag == "a"
        self.open.append((tag, element))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._close_from(i)
                break
            if self.open[i][0] in BLOCKS and tag not in BLOCKS:
                break  # a stray end of an inline element

    def _close_from(self, i):
        for tag, _ in self.open[i:]:
            self.skipping -= tag in SKIPPED
            self.links -= tag == "a"
            self.block += tag in BLOCKS
        del self.open[i:]

    def handle_data(self, data):
        if not self.skipping:
            self.runs.append((self.open[-1][1], self.block, data, self.links > 0))

    def main_text(self, kept: np.ndarray) -> str:
        """Text of the kept elements: white space as one space, blocks in page order joined by one space."""
        blocks: dict[int, list[str]] = {}
        for element, block, text, _ in self.runs:
            if kept[element]:
                blocks.setdefault(block, []).append(text)
        return " ".join(t for t in (" ".join("".join(b).split()) for b in blocks.values()) if t)


def node_features(page: PageTree, names: bool = True) -> np.ndarray:
    """One row per block element; without ``names``, tag and attribute words are left out."""
    n = len(page.tags)
    parent = np.array(page.parents)
    chars, linked, marks, tags = np.zeros((4, n))
    for element, _, text, in_link in page.runs:
        size = len(text.strip())
        chars[element] += size
        linked[element] += size * in_link
        marks[element] += text.count(".") + text.count(",")
    tags += 1
    depth, above_aside, above_main = np.zeros((3, n))
    aside = np.array([len(w & ASIDE_WORDS) for w in page.words]) * names
    main = np.array([len(w & MAIN_WORDS) for w in page.words]) * names
    for i in range(1, n):
        p = parent[i]
        depth[i] = depth[p] + 1
        above_aside[i], above_main[i] = above_aside[p] + (aside[p] > 0), above_main[p] + (main[p] > 0 and p > 0)
    for i in range(n - 1, 0, -1):  # sums over subtrees; children come after their parents
        for sums in (chars, linked, marks, tags):
            sums[parent[i]] += sums[i]
    siblings = np.bincount(parent[1:], minlength=n)[parent] if n > 1 else np.ones(n)
    largest = np.zeros(n)
    np.maximum.at(largest, parent[1:], chars[1:])
    return np.column_stack([
        np.log1p(chars), chars / tags, linked / np.maximum(1, chars), marks / np.maximum(1, chars), depth, siblings,
        chars / np.maximum(1, chars[parent]), chars / np.maximum(1, largest[parent]), chars / max(1, chars[0]),
        aside > 0, above_aside > 0, main > 0, above_main > 0,
        [t == "p" for t in page.tags], [t in ("li", "ul", "ol") for t in page.tags], [t[0] == "h" and t[1:].isdigit() for t in page.tags],
    ]).astype(float)


def markup_labels(page: PageTree) -> np.ndarray:
    """What the page's own markup says: 1 for elements in its article that nothing marks as an aside."""
    roots = [i for i, w in enumerate(page.words) if page.tags[i] in ("article", "main") or {"article", "body"} <= w]
    if not roots:
        text = np.zeros(len(page.tags))
        for element, _, run, _ in page.runs:
            if page.tags[element] == "p":
                text[page.parents[element]] += len(run)
        roots = [int(text.argmax())] if text.any() else []
    inside = np.zeros(len(page.tags), int)
    for i in range(1, len(page.tags)):
        inside[i] = (i in roots or inside[page.parents[i]]) and not page.words[i] & ASIDE_WORDS
    return inside


def with_asides(html: str, turn: int) -> str:
    """The page with two of its paragraphs repeated as an aside, inside its article and after it.

    Pages differ in the asides they have; this shows the trees named ones that read like the text itself.
    """
    copied = "".join(re.findall(r"<p>.*?</p>", html, re.S)[turn % 3 :: 3][:2])
    named = [f'<div class="{w}">{copied}</div>' for w in sorted(ASIDE_WORDS)]
    inside, after = named[turn % len(named)], named[(turn * 7 + 3) % len(named)]
    return html.replace("</article>", f"{inside}</article>{after}").replace("</main>", f"{inside}</main>{after}")


def consistent_choice(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The best labelling of a tree in which elements below a dropped one are dropped too.

    An element is main text, a mere container of it, or dropped. Main text and
    containers may hold dropped parts; main text holds no containers. The sum of
    the main elements' log-odds is made largest.
    """
    n = len(parents)
    main, holder = log_odds.astype(float).copy(), np.full(n, -0.1)
    for i in range(n - 1, 0, -1):
        main[parents[i]] += max(0.0, main[i])
        holder[parents[i]] += max(0.0, main[i], holder[i])
    state = np.zeros(n, int)  # 0 dropped, 1 main text, 2 container
    state[0] = 2
    for i in range(1, n):
        above = state[parents[i]]
        if above == 2 and holder[i] > max(0.0, main[i]):
            state[i] = 2
        elif above and main[i] > 0:
            state[i] = 1
    return state == 1


def fit_page_model(pages: DataFrame) -> BoostedTrees | None:
    """Learn from a bounded sample of ``pages`` (page_id, html); None without any block of text."""
    share = min(1.0, SAMPLE_PAGES / max(1, pages.count()))
    drawn = F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < 1_000_000 * share

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for i, html in enumerate(batch.column(0)):
                text = html.as_py().decode("utf-8", "replace")
                page = PageTree(with_asides(text, i) if i % 2 == 0 else text)
                rows.extend(node_features(page, names=i % 2 == 0)[1:].tolist())
                labels.extend(markup_labels(page)[1:].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.int32())], ["features", "label"])

    # copies share a hash and are drawn together, so they count once
    sample = pages.where(F.col("html").isNotNull() & drawn).select(text_bytes("html")).distinct()
    found = sample.sortWithinPartitions(F.xxhash64("html")).mapInArrow(each, "features array<double>, label int").toArrow()
    if not len(found):
        return None
    return fit_trees(np.array(found["features"].to_pylist()), found["label"].to_numpy().astype(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of every page and its length ``n_chars`` in characters.

    A null or empty page has an empty text, as has every page without a model.
    Repeated rows are returned as often as given; other columns are ignored.
    """
    known = pages.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> list[pa.Array]:
        if known.value is None or not texts:
            return [pa.array([""] * len(texts), pa.string()), pa.array([0] * len(texts), pa.int64())]
        trees = [PageTree(t.decode("utf-8", "replace")) for t in texts]
        log_odds = known.value.log_odds(np.concatenate([node_features(p) for p in trees]))
        parts = np.split(log_odds, np.cumsum([len(p.tags) for p in trees])[:-1])
        found = [p.main_text(consistent_choice(p.parents, odds)) for p, odds in zip(trees, parts)]
        return [pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]

    return add_text_columns(pages.select("page_id", "url", "html"), "text string, n_chars long", compute, "html").drop("html")
