"""The main text of web pages, without menus, notices, adverts or comments.

Every page becomes a tree of its block elements.  Boosted trees judge each
element from how dense its text is, which words its attributes hold, how deep
it lies, and how it compares with its siblings.  Single judgements may clash:
a paragraph looks like an article's even where it is part of a reader comment.
So the labels of a page are chosen together.  An element is either all text to
keep, all text to drop, or open, in which case its children are judged anew;
the most likely choice without a clash between an element and its ancestors
follows from one pass up the tree and one down.

``llm.page_layouts`` makes the labelled pages that the trees learn from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.llm.page_layouts import labelled_page
from opulens.operators.boosting import BoostSettings
from opulens.operators.ensembles import Ensemble, bin_edges, grow_together, predict_margin, to_bins

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Text inside these is never part of the page's text.
SILENT = set("head title script style template noscript svg math iframe object canvas audio video select textarea datalist".split())
#: Elements by what they usually hold; those listed here start a new line.
KINDS = {
    "main": "article main",
    "part": "body div section center details hgroup",
    "paragraph": "p",
    "heading": "h1 h2 h3 h4 h5 h6",
    "quote": "blockquote pre figure figcaption address",
    "list": "ul ol dl menu",
    "item": "li dt dd summary",
    "table": "table thead tbody tfoot tr td th caption",
    "header": "header",
    "form": "form fieldset legend dialog",
    "aside": "aside",
    "footer": "footer",
    "menu": "nav",
}
KIND_OF = {tag: i for i, tags in enumerate(KINDS.values()) for tag in tags.split()}
INLINE, CONTROL = len(KINDS), len(KINDS) + 1
CONTROLS = {"button", "label", "ins", "output"}
#: Words in class, id, role and similar attributes, by what they hint at.
HINTS = {
    "text": "article articlebody body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tabs toc toolbar topbar",
    "header": "banner brand header headline logo masthead tagline top",
    "footer": "bottom colophon copyright credits footer imprint legal",
    "side": "aside complementary column rail side sidebar widget widgets",
    "notice": "alert consent cookie cookies gdpr message modal notice notification overlay paywall popup warning",
    "advert": "ad ads adsbygoogle advert advertisement adverts affiliate promo promotion sponsor sponsored",
    "form": "contact field form login newsletter register search signup subscribe subscription",
    "comment": "comment commentlist comments discussion disqus replies reply respond response responses thread",
    "related": "also more next previous recommended related recent share sharing social tags teaser trending",
    "hidden": "hidden invisible none",
}
HINT_OF = {word: 1 << i for i, words in enumerate(HINTS.values()) for word in words.split()}
HINT_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label", "name"}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A start tag in the first column ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "menu"}

PAGES_TO_LEARN_FROM = 600
SETTINGS = BoostSettings(max_iter=60, max_depth=5, step_size=0.25, min_instances_per_node=5)
#: What leaving an element open costs, in log likelihood.
OPEN = math.log(0.5)
PAGES_AT_ONCE, CHARS_AT_ONCE = 500, 1 << 24


class Page(HTMLParser):
    """The block elements of a page and its runs of text.

    Inline elements count as part of their parent unless their attributes hint
    at something.  Missing end tags are supplied as browsers do."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.kind, self.parent, self.hints, self.start = [KIND_OF["body"]], [-1], [0], [0]
        #: (element, text, in a link), or None between blocks.
        self.runs: list[tuple[int, str, bool] | None] = []
        self.chars = 0
        # (tag, element, is silent, is a link)
        self.open = [("", 0, False, False)]
        self.count: Counter = Counter()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.runs.append((self.open[-1][1], " ", False) if tag != "hr" else None)
            return
        kind = KIND_OF.get(tag)
        if kind is not None:
            self._close({"p"}, SCOPES | {"td", "th"})
            self.runs.append(None)
        if tag in ENDS:
            self._close(ENDS[tag], SCOPES)
        _, element, silent, link = self.open[-1]
        hints = 0
        for name, value in attrs:
            if name in HINT_ATTRIBUTES and value:
                for word in WORDS.findall(value):
                    hints |= HINT_OF.get(word.lower(), 0)
            elif name == "hidden" or (name == "style" and value and "none" in value):
                hints |= HINT_OF["hidden"]
        if kind is not None or hints or tag in CONTROLS:
            self.kind.append(kind if kind is not None else CONTROL if tag in CONTROLS else INLINE)
            self.parent.append(element)
            self.hints.append(hints)
            self.start.append(self.chars)
            element = len(self.kind) - 1
        self.open.append((tag, element, silent or tag in SILENT, link or tag == "a"))
        self.count[tag] += 1

    def _pop_from(self, i: int) -> None:
        self.count.subtract(tag for tag, *_ in self.open[i:])
        del self.open[i:]

    def _close(self, ended: set[str], scopes: set[str]) -> None:
        """End the outermost open element of ``ended`` within the scope."""
        if not any(self.count[tag] for tag in ended):
            return
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in scopes:
                break
            if self.open[i][0] in ended:
                found = i
        if found:
            self._pop_from(found)

    def handle_endtag(self, tag: str) -> None:
        is_block = tag in KIND_OF
        if is_block:
            self.runs.append(None)
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._pop_from(i)
                return
            if not is_block and self.open[i][0] in KIND_OF:
                return

    def handle_data(self, data: str) -> None:
        _, element, silent, link = self.open[-1]
        if not silent:
            self.runs.append((element, data, link))
            self.chars += len(data)


SUMS = 7  # characters, characters in links, ends of sentences, commas, runs of text, paragraphs, elements
FLAGS = [KIND_OF[t] for t in ("article", "nav", "header", "footer", "aside", "form", "li")]
N_FEATURES = 17 + 2 * len(HINTS) + len(FLAGS)


def element_features(page: Page) -> np.ndarray:
    """One line of numbers per element."""
    n = len(page.kind)
    sums = np.zeros((n, SUMS))
    rows: list[tuple] = []
    for run in page.runs:
        if run and (text := run[1].strip()):
            size = len(text)
            rows.append((run[0], size, size if run[2] else 0, text.count(".") + text.count("!") + text.count("?"), text.count(","), 1))
    if rows:
        found = np.array(rows)
        np.add.at(sums[:, :5], found[:, 0], found[:, 1:])
    kind, parent = np.array(page.kind), np.array(page.parent)
    own = sums[:, 0].copy()
    sums[:, 5], sums[:, 6] = kind == KIND_OF["p"], 1
    above_kinds, above_hints = [0] * n, [0] * n
    count, same, place, depth = Counter(page.parent), Counter(zip(page.parent, page.kind)), [0] * n, [0] * n
    seen: Counter = Counter()
    for i in range(1, n):
        p = page.parent[i]
        above_kinds[i], above_hints[i] = above_kinds[p] | 1 << page.kind[p], above_hints[p] | page.hints[p]
        place[i], depth[i] = seen[p], depth[p] + 1
        seen[p] += 1
    for i in range(n - 1, 0, -1):
        sums[page.parent[i]] += sums[i]
    chars, links, stops, commas, runs, paragraphs, elements = sums.T
    some, up = np.maximum(chars, 1), np.where(parent < 0, 0, parent)
    siblings = np.array([count[p] for p in page.parent])
    others = (chars[up] - chars) / np.maximum(siblings - 1, 1)
    columns = [
        kind, np.log1p(chars), links / some, chars / elements, chars / np.maximum(runs, 1), 100 * stops / some, 100 * commas / some,
        chars / max(chars[0], 1), np.array(page.start) / max(page.chars, 1), own / some, paragraphs, elements, depth,
        siblings, [same[k] for k in zip(page.parent, page.kind)], np.array(place) / siblings, np.log1p(chars) - np.log1p(others),
    ]
    columns += [np.array(masks) >> i & 1 for masks in (page.hints, above_hints) for i in range(len(HINTS))]
    columns += [np.array(above_kinds) >> i & 1 for i in FLAGS]
    return np.stack(columns, axis=1).astype(float)


def keep_elements(parent: list[int], margins: np.ndarray) -> list[bool]:
    """Which elements' own text to keep, from each one's log-odds.

    The likeliest labels under which everything inside a kept element is kept,
    and everything inside a dropped one dropped."""
    keep, drop = (-np.logaddexp(0, -margins)).tolist(), (-np.logaddexp(0, margins)).tolist()
    split = [OPEN] * len(parent)
    for i in range(len(parent) - 1, 0, -1):
        p = parent[i]
        keep[p] += keep[i]
        drop[p] += drop[i]
        split[p] += max(keep[i], drop[i], split[i])
    # True: keep all, False: drop all, None: open.
    labels: list[bool | None] = []
    for i, p in enumerate(parent):
        label = labels[p] if p >= 0 else None
        if label is None and split[i] < max(keep[i], drop[i]):
            label = keep[i] >= drop[i]
        labels.append(label)
    return [margin > 0 if label is None else label for label, margin in zip(labels, margins)]


def page_text(page: Page, kept: list[bool]) -> str:
    """The kept text: a line per block, white space as single spaces."""
    lines, line = [], []
    for run in page.runs:
        if run is None:
            lines.append(" ".join("".join(line).split()))
            line = []
        elif kept[run[0]]:
            line.append(run[1])
    lines.append(" ".join("".join(line).split()))
    return "\n".join(filter(None, lines))


def _labelled_elements(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features of made pages' elements that hold only main text, or none."""
    for batch in batches:
        for number in batch["id"]:
            html, main = labelled_page(int(number))
            page = Page(html)
            sizes = np.zeros((len(page.kind), 2))
            for run in page.runs:
                if run and run[1].strip():
                    sizes[run[0], int(run[1].strip() in main)] += 1
            for i in range(len(sizes) - 1, 0, -1):
                sizes[page.parent[i]] += sizes[i]
            clear = (sizes.sum(axis=1) > 0) & (sizes.min(axis=1) == 0)
            features = pd.DataFrame(element_features(page)[clear], columns=FEATURES)
            yield features.assign(label=(sizes[clear, 1] > 0).astype(float))


FEATURES = [f"f{i}" for i in range(N_FEATURES)]


def train_extractor(spark: SparkSession, pages: int = PAGES_TO_LEARN_FROM) -> Callable[[np.ndarray], np.ndarray]:
    """Learn to tell main text from the rest, from so many made pages.  Returns
    a function from features to log-odds."""
    schema = ", ".join(f"{f} double" for f in [*FEATURES, "label"])
    rows = spark.range(0, pages, 1, 8).mapInPandas(_labelled_elements, schema).persist()
    model, edges = Ensemble(SETTINGS), bin_edges(rows, FEATURES)
    grow_together("classifier", rows, FEATURES, "label", [model], edges=edges).unpersist()
    rows.unpersist()
    return lambda features: predict_margin(model, to_bins(features, edges))


def extract_text(df: DataFrame, judge: Callable[[np.ndarray], np.ndarray], html: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the main text of every page: its blocks in order, one line
    each.  Character references are decoded and white space inside a block is
    one space.  A page without main text, or null, gives an empty text.  A
    column named like the new one is replaced, all others stay."""
    kept = [c for c in df.columns if c not in (text, html)]

    def pages_of(htmls: list[str | None]) -> list[str]:
        pages = [Page(h or "") for h in htmls]
        margins = judge(np.concatenate([element_features(p) for p in pages]))
        ends = np.cumsum([len(p.kind) for p in pages])
        return [page_text(p, keep_elements(p.parent, m)) for p, m in zip(pages, np.split(margins, ends[:-1]))]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            at = 0
            while at < large.num_rows:
                # Few very long pages, or many short ones.
                sizes = np.cumsum([len(h.as_py() or "") for h in large.column(large.num_columns - 1).slice(at, PAGES_AT_ONCE)])
                batch = large.slice(at, max(1, int(np.searchsorted(sizes, CHARS_AT_ONCE))))
                at += batch.num_rows
                texts = pages_of(batch.column(batch.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "__text"])

    rows = df.select(*kept, F.col(html).alias("__html"))
    out = rows.mapInArrow(extract, rows.withColumn("__text", F.lit("")).schema)
    named = [F.col("__html").alias(html)] if html != text else []
    return out.select(*kept, *named, F.col("__text").alias(text))
