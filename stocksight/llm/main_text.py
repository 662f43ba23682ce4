"""Main text of web pages, without menus, adverts, comments and other parts around it.

Boosted trees judge every element of a page by its text and link density, the
words in its tag, class and id, its depth and its siblings: is all of it main
text, part of it, or nothing?  The likeliest consistent answers for the whole
page are then found from the leaves up: an element taken or dropped as a whole
decides for everything in it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.boosted_trees import BoostedTrees, fit_trees
from stocksight.llm.page_layouts import MARK, example_pages
from stocksight.llm.storage import batch_of
from stocksight.session import ship_package

_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

# Elements without content, those whose content is never text of the page, and
# those that only format text within a block.
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(("script style title textarea select option button noscript template iframe object svg "
                    "canvas audio video").split())
INLINE = frozenset(("a b i u s em strong small big sub sup font abbr acronym cite code kbd samp var tt q mark time "
                    "dfn bdi bdo del data ruby rt rp nobr strike center br").split())
# Elements whose text is one block and holds no others.
BLOCK_OF_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
# An element in the first place ends open ones in the second.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
        "th": ("td", "th")}
# Up to the ">" of a start tag; one inside a quoted value does not count.
_TAG = re.compile(r"""([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STOPS = re.compile(r"[.,;:!?]")


class Page:
    """Elements of one page in document order, and its text in pieces."""

    def __init__(self, html: str):
        self.parents, self.tags, self.names = [-1], ["page"], [()]
        self.last = [0]                                   # last element inside each one
        self.pieces: list[tuple[int, str]] = []           # (element, text); -1: between blocks
        self.linked: list[int] = []                       # pieces within a link
        self._stack, self._open, self._link = [0], defaultdict(int), False
        self._read(html)
        while self._stack:
            self._close()

    def _close(self) -> None:
        element = self._stack.pop()
        self._open[self.tags[element]] -= 1
        self.last[element] = len(self.tags) - 1

    def _element(self, tag: str, names: tuple) -> int:
        self.parents.append(self._stack[-1])
        self.tags.append(tag)
        self.names.append(names)
        self.last.append(len(self.tags) - 1)
        return len(self.tags) - 1

    def _block(self) -> None:
        self.pieces.append((-1, " "))
        self._link = False

    def _text(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        if not text or text.isspace():
            self.pieces.append((self.pieces[-1][0] if self.pieces else -1, " "))
            return
        holder = self._stack[-1]
        if self.tags[holder] not in BLOCK_OF_TEXT:
            # Loose text gets an element of its own, which goes on until the next block.
            before = self.pieces[-1][0] if self.pieces else -1
            same = before >= 0 and self.tags[before] == "text" and self.parents[before] == holder
            holder = before if same else self._element("text", ())
        if self._link:
            self.linked.append(len(self.pieces))
        self.pieces.append((holder, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br" and self.pieces:
                self.pieces.append((self.pieces[-1][0], " "))
            self._link = tag == "a" or self._link
            return
        names = tuple(w.lower() for v in _NAMES.findall(attributes) for w in _WORDS.findall(v)) if attributes else ()
        if tag in ("span", "label", "ins") and not names:
            return
        self._block()
        if tag in VOID:
            return
        ended = ENDS.get(tag, ())
        while self.tags[self._stack[-1]] in BLOCK_OF_TEXT or self.tags[self._stack[-1]] in ended:
            self._close()
        self._stack.append(self._element(tag, names))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        elif tag not in INLINE and self._open[tag]:
            self._block()
            while self.tags[self._stack[-1]] != tag:
                self._close()
            self._close()

    def _read(self, html: str) -> None:
        at, size = 0, len(html)
        while at < size:
            mark = html.find("<", at)
            if mark < 0:
                mark = size
            if mark > at:
                self._text(html[at:mark])
            if html.startswith("<!--", mark):
                end = html.find("-->", mark + 4)
                at = size if end < 0 else end + 3
            elif html.startswith(("<!", "<?", "</"), mark):
                end = html.find(">", mark)
                if html[mark + 1] == "/" and end > 0:
                    self._end(html[mark + 2:end].strip().lower())
                at = size if end < 0 else end + 1
            elif html[mark + 1:mark + 2].isalpha():
                found = _TAG.match(html, mark + 1)
                if not found:
                    return
                tag, at = found[1].lower(), found.end()
                if tag in HIDDEN:
                    self._block()
                    end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
                    at = size if end is None else end.start()
                else:
                    self._start(tag, found[2])
            elif mark < size:
                self._text("<")
                at = mark + 1
            else:
                at = size

    def text(self, taken: list[bool]) -> str:
        """The text of the elements in ``taken``, blocks and white space parted by one space."""
        return " ".join("".join(t if e < 0 or taken[e] else "" for e, t in self.pieces).split())


def _features(pages: list[Page], weights: dict[str, float]) -> np.ndarray:
    """One row of numbers per element of all pages."""
    sizes = np.array([len(p.tags) for p in pages])
    first = np.cumsum(sizes) - sizes
    start = np.repeat(first, sizes)
    count = int(sizes.sum())
    parent = np.maximum(np.concatenate([p.parents for p in pages]), 0) + start
    last = np.concatenate([p.last for p in pages]) + start
    own = np.zeros((count + 1, 5))                        # text, linked text, stops, elements, headings
    own[:-1, 3] = 1
    depth, score, least, most = (np.zeros(count) for _ in range(4))
    at = 0
    for page, offset in zip(pages, first.tolist(), strict=True):
        linked = set(page.linked)
        for number, (element, text) in enumerate(page.pieces):
            if element >= 0:
                row = own[offset + element]
                row[0] += len(text)
                row[1] += len(text) if number in linked else 0
                row[2] += len(_STOPS.findall(text))
        for up, tag, names in zip(page.parents, page.tags, page.names, strict=True):
            weight = weights.get(f"<{tag}>", 0.0) + sum(weights.get(n, 0.0) for n in names)
            score[at] = weight
            if up >= 0:
                up += offset
                depth[at] = depth[up] + 1
                least[at], most[at] = min(least[up], weight), max(most[up], weight)
            own[at, 4] = tag in BLOCK_OF_TEXT and tag[0] == "h"
            at += 1
    before = np.vstack([np.zeros(5), own[:-1].cumsum(0)])
    inside = before[last + 1] - before[:-1]
    text, links, stops, elements, headings = inside.T
    page_text = text[start] + 1
    # An element's siblings: how many there are, which place it has, and their text.
    children = np.bincount(parent, minlength=count)[parent]
    order = np.argsort(parent, kind="stable")
    group = np.r_[True, parent[order][1:] != parent[order][:-1]]
    place = np.empty(count)
    place[order] = np.arange(count) - np.maximum.accumulate(np.where(group, np.arange(count), 0))
    tags = [t for p in pages for t in p.tags]
    return np.stack([
        np.minimum(depth, 20), np.log1p(text), text / page_text, links / (text + 1), stops / (text + 1),
        np.log1p(text / elements), np.log1p(elements), headings / elements,
        place / children, np.log1p(children), text / (text[parent] + 1),
        text[parent] / children, (before[:-1, 0] - before[start, 0]) / page_text,
        score, score[parent], least, most,
        np.array([t in BLOCK_OF_TEXT for t in tags]), np.array([t == "text" for t in tags]),
    ], 1)


@dataclass
class TextModel:
    """Weights of names, and trees for "holds main text" and "holds other text"."""

    weights: dict[str, float]
    holds_main: BoostedTrees
    holds_other: BoostedTrees

    def texts(self, pages: list[Page]) -> list[str]:
        """The main text of every page."""
        rows = _features(pages, self.weights)
        # Costs of the three answers: all main text, none of it, or some.
        main, other = self.holds_main.margins(rows), self.holds_other.margins(rows)
        yes, no = (lambda m: np.logaddexp(0, -m)), (lambda m: np.logaddexp(0, m))
        take, drop, part = yes(main) + no(other), no(main) + yes(other), yes(main) + yes(other)
        texts, at = [], 0
        for page in pages:
            size = len(page.tags)
            own = slice(at, at + size)
            last = np.array(page.last) + 1
            whole = [np.r_[0, c[own].cumsum()] for c in (take, drop)]
            taken, dropped = ((c[last] - c[:-1]).tolist() for c in whole)
            split, at = part[own].tolist(), at + size
            answer = [0] * size
            for element in range(size - 1, -1, -1):
                best = min(taken[element], dropped[element])
                answer[element] = taken[element] < dropped[element]
                if page.last[element] > element and split[element] < best:
                    best, answer[element] = split[element], None
                if element:
                    split[page.parents[element]] += best
            for element in range(1, size):
                above = answer[page.parents[element]]
                if above is not None:
                    answer[element] = above
            texts.append(page.text(answer))
        return texts


@lru_cache(maxsize=2)
def trained_model(examples: int = 500) -> TextModel:
    """A model fitted to ``examples`` pages with known main text; always the same one."""
    pages = [Page(html) for html in example_pages(examples)]
    main, other = [], []
    for page in pages:
        marked, plain = np.zeros((2, len(page.tags) + 1))
        for element, text in page.pieces:
            if element >= 0:
                (marked if MARK in text else plain)[element + 1] += 1
        for element in {e for e, t in page.pieces if e >= 0 and MARK in t}:
            plain[element + 1] = 0                        # links and the like within main text
        last = np.array(page.last) + 1
        for sums, counts in ((main, marked.cumsum()), (other, plain.cumsum())):
            sums.append(counts[last] - counts[:-1])
        page.pieces = [(e, t.replace(MARK, "")) for e, t in page.pieces]
    main, other = np.concatenate(main), np.concatenate(other)
    # A name's weight: how much more often its elements hold main text than other text.
    seen: dict[str, list] = defaultdict(lambda: [1.0, 1.0])
    named = ((f"<{t}>", *n) for p in pages for t, n in zip(p.tags, p.names, strict=True))
    for names, m, o in zip(named, main.tolist(), other.tolist(), strict=True):
        if m + o:
            for name in names:
                seen[name][0] += m / (m + o)
                seen[name][1] += o / (m + o)
    weights = {name: float(np.log(m / o)) for name, (m, o) in seen.items()}
    rows, text = _features(pages, weights), main + other > 0
    return TextModel(weights, *(fit_trees(rows[text], (y[text] > 0).astype(float)) for y in (main, other)))


def main_texts(pages: DataFrame, examples: int = 500, batch_characters: int = 4_000_000) -> DataFrame:
    """``page_id, url, text`` for every page: its main text, empty if there is none.

    ``pages`` has ``page_id, url, html``; other columns are ignored, repeated
    rows give one row each, a null page is empty.  Character references are
    decoded; blocks and white space are parted by one space.  The model is
    fitted to ``examples`` made-up pages, so results do not depend on the
    pages at hand.
    """
    ship_package(pages.sparkSession)
    model = trained_model(examples)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append((page_id, url, Page(html)))
                size += len(html)
                if size >= batch_characters:
                    ids, urls, parsed = zip(*held, strict=True)
                    yield batch_of(_ARROW, [ids, urls, model.texts(parsed)])
                    held, size = [], 0
        if held:
            ids, urls, parsed = zip(*held, strict=True)
            yield batch_of(_ARROW, [ids, urls, model.texts(parsed)])

    return pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit(""))).mapInArrow(
        extract, "page_id long, url string, text string")
