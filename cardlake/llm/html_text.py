"""Extract the main text of web pages by labelling their blocks with a recurrent network.

A page is read as the sequence of its blocks of text. Each block is described by
the tags, classes and ids above it, by its words and by its length, all hashed
to short vectors. A bidirectional LSTM labels every block as main text or not,
so a block is judged by all that stands before and after it on the page. The
network is trained on pages composed from the building blocks of common page
templates, for which the right labels are known.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.lstm import SequenceLabeller

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style title noscript template svg iframe object canvas select textarea button".split())
PATH_BITS, WORD_BITS = 12, 5
OWN = (1 << WORD_BITS) + 3
FEATURES = OWN + 2 * (1 << PATH_BITS)
PAGES, ROUNDS = 640, 12

# What a page's head may hold; anything else begins the body, whether or not the head was closed.
IN_HEAD = frozenset("title meta link base style script noscript template".split())
Block = tuple[tuple[str, ...], str, bool]  # names above the text, the text, whether it is all links


class _Blocks(HTMLParser):
    """Collects the blocks of a page; text that a browser does not show is skipped."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = True

    def _finish(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = tuple(name for tag, own in self.open if tag not in INLINE for name in own)
            self.blocks.append((names, text, self.linked))
        self.text, self.linked = [], True

    def _leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self._finish()
            if self.open and self.open[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
                self.open.pop()
        if tag not in EMPTY:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            self.open.append((tag, (tag, *re.findall(r"[a-z]+", named))))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._finish()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        tags = {tag for tag, _ in self.open}
        if not tags & HIDDEN:
            self.text.append(data)
            self.linked &= "a" in tags or not data.strip()

    def close(self) -> None:
        super().close()
        self._finish()


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in their order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


@lru_cache(maxsize=100_000)
def _bucket(name: str, bits: int) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) * 0x9E3779B1 % (1 << 32) >> (32 - bits)


@lru_cache(maxsize=10_000)
def _path_features(names: tuple[str, ...]) -> np.ndarray:
    """The features that are 1 for a block below these names."""
    near = [(1 << PATH_BITS) + _bucket(name, PATH_BITS) for name in names[-2:]]
    return OWN + np.unique(np.array([_bucket(name, PATH_BITS) for name in names] + near, np.int64))


def _features(block: Block) -> np.ndarray:
    """The first ``OWN`` features, which describe the text."""
    _, text, linked = block
    x = np.empty(OWN, np.float32)
    words = text.lower().split()
    x[:-3] = np.bincount([_bucket(word, WORD_BITS) for word in words], minlength=1 << WORD_BITS) / len(words)
    x[-3:] = np.log1p(len(text)) / 8, linked, text[-1] in ".!?:"
    return x


def _sequences(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pages side by side, padded to the longest, with the features that occur in them, and the mask."""
    paths = {names: _path_features(names) for blocks in pages for names, _, _ in blocks}
    columns = np.unique(np.concatenate([np.arange(OWN), *paths.values()]))
    places = {names: np.searchsorted(columns, found) for names, found in paths.items()}
    x = np.zeros((max(map(len, pages)), len(pages), len(columns)), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, blocks in enumerate(pages):
        mask[:len(blocks), k] = 1
        for t, block in enumerate(blocks):
            x[t, k, :OWN] = _features(block)
            x[t, k, places[block[0]]] = 1
    return x, columns, mask


# Names that page templates commonly give to their parts; the first of each is also an element's name.
PARTS = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs topnav toc pagination links",
    "header": "header masthead topbar branding logo sitename banner hero",
    "footer": "footer copyright legal colophon bottom credits",
    "aside": "aside sidebar widget related rail recommended trending popular tags share social",
    "notice": "notice cookie consent alert gdpr popup modal message warning announcement",
    "ad": "ad ads advert advertisement sponsored promo sponsor banner",
    "form": "form search login subscribe newsletter signup contact",
    "comments": "comments comment disqus replies reply respond discussion",
}
MAIN = "article main content post entry body story text page blog single"


def _made_page(rng: random.Random) -> tuple[list[Block], list[int]]:
    """Blocks of an invented page from random template parts, with 1 for main text."""
    def words(a: int, b: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzéèäöüñ", k=rng.randint(1, 11))) for _ in range(rng.randint(a, b)))

    def part(kind: str) -> list[Block]:
        names = PARTS[kind].split()
        tag = names[0] if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6 else "div"
        own = rng.sample(names, rng.randint(0 if tag != "div" else 1, 2))
        around = ("html", "body", *(["div"] if rng.random() < 0.3 else []), tag, *own)
        if kind in ("nav", "header", "aside", "footer") and rng.random() < 0.6:
            return [((*around, *rng.choice([("ul", "li"), ("div",), ("p",)])), words(1, 4), True) for _ in range(rng.randint(1, 8))]
        return [((*around, *rng.choice([(), ("p",), ("h", "h3"), ("div",)])), words(2, 40) + rng.choice(["", "."]), rng.random() < 0.2)
                for _ in range(rng.randint(1, 6 if kind == "comments" else 3))]

    main = MAIN.split()
    tag = rng.choice(["article", "main", "div", "section"])
    around = ("html", "body", *(["div"] if rng.random() < 0.3 else []), tag, *rng.sample(main, rng.randint(0 if tag in ("article", "main") else 1, 2)))
    text = [((*around, "h1"), words(1, 12), False)] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 14)):
        inner = rng.choice([("p",)] * 6 + [("p", "p"), ("ul", "li"), ("blockquote",), ("h2",), ("pre",), ("table", "tr", "td"), (), ("div",), ("figure", "figcaption")])
        text.append(((*around, *inner), words(1, rng.choice([3, 20, 120])) + rng.choice(["", ".", "."]), rng.random() < 0.03))
    before = [b for kind in rng.sample(["nav", "header", "notice", "ad", "form", "aside"], rng.randint(0, 4)) for b in part(kind)]
    after = [b for kind in rng.sample(["footer", "comments", "ad", "aside", "nav", "form", "notice"], rng.randint(0, 4)) for b in part(kind)]
    inside = [((*around, *names), *rest) for names, *rest in ((n[2:], *r) for n, *r in part(rng.choice(["ad", "aside", "nav", "notice", "form"])))] if rng.random() < 0.3 else []
    at = rng.randint(0, len(text))
    labels = [0] * len(before) + [1] * at + [0] * len(inside) + [1] * (len(text) - at) + [0] * len(after)
    return before + text[:at] + inside + text[at:] + after, labels


def trained_labeller(pages: int = PAGES, rounds: int = ROUNDS, seed: int = 0) -> SequenceLabeller:
    """A network trained on this many invented pages."""
    rng = random.Random(seed)
    made = sorted((_made_page(rng) for _ in range(pages)), key=lambda page: len(page[0]))
    batches = []
    for k in range(0, pages, 32):
        x, columns, mask = _sequences([blocks for blocks, _ in made[k:k + 32]])
        labels = np.zeros_like(mask)
        for column, (_, right) in enumerate(made[k:k + 32]):
            labels[:len(right), column] = right
        batches.append((x, columns, mask, labels))
    rng.shuffle(batches)
    labeller = SequenceLabeller(FEATURES, seed=seed)
    labeller.fit(batches, rounds)
    return labeller


def main_texts(labeller: SequenceLabeller, pages: list[str]) -> list[str]:
    """The main text of each page: its main blocks joined by one space."""
    blocks = [page_blocks(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if blocks[k]), key=lambda k: len(blocks[k]))
    while order:
        together = max(1, min(64, 20_000 // len(blocks[order[-1]])))
        group, order = order[-together:], order[:-together]
        keep = labeller.predict(*_sequences([blocks[k] for k in group])) > 0.5
        for column, k in enumerate(group):
            texts[k] = " ".join(text for (_, text, _), main in zip(blocks[k], keep[:, column], strict=False) if main)
    return texts


def extract_main_text(pages: DataFrame, html_col: str = "html", labeller: SequenceLabeller | None = None) -> DataFrame:
    """All columns of ``pages`` but the html, then ``text``, the main text of the page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments of readers are left out. Character references are decoded and
    white space within a block becomes one space. A page without main text, or
    without html, has an empty text. An input column named text is replaced.
    """
    labeller = labeller or trained_labeller()
    others = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*[F.col(f"`{c}`") for c in others], F.coalesce(F.col(html_col), F.lit("")).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = main_texts(labeller, part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)
