"""Find passages of benchmark items in documents by Wu-Manber search over words.

Every run of ten words of an item is a test string. A cursor looks at the last
few words of a possible occurrence only. The shift table tells from their hash
how many positions cannot hold the end of a test string, and the cursor jumps
over them, so text unlike the items is seen at about every eighth word. Where the
shift is 0, the bucket of the hash names the test strings that may end there, and
comparing the words themselves decides.

Cursors of many stretches of text move at once as numpy arrays. Items are taken
in blocks of bounded size, with one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored
from cardlake.llm.words import BASE, slices, text_bytes, word_hashes

WORDS = 10
LOOKED_AT = 3
SHIFT_BITS = 20
CURSOR_WORDS = 64
BLOCK_BYTES, COMPARED_BYTES = 8 << 20, 1 << 20

SPACE = 32
# What each byte of UTF-8 text becomes: digits, letters in lower case and all of non-ASCII stay, the rest separates words.
WORD_BYTES = np.array([b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else SPACE for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """The words of several texts: ``text`` holds them with one space after each, ``first`` the number of each text's first word."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The words of each text, null ones as empty; a word never runs on into the next text."""
    raw, begin = text_bytes(texts)
    text = WORD_BYTES[raw]
    in_word = text != SPACE
    after_word = np.zeros(len(text), dtype=bool)
    after_word[1:] = in_word[:-1] & ~in_word[1:]
    first = np.searchsorted(np.flatnonzero(after_word), begin)
    text = text[in_word | after_word]
    end = np.flatnonzero(text == SPACE)
    start = np.r_[0, end[:-1] + 1] if len(end) else end
    return Words(text, start, end, word_hashes(text, start, end), first)


def _run_hash(words: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The hash of the run of ``length`` words that begins at each of ``first``."""
    found = np.zeros(len(first), dtype=np.uint64)
    for k in range(length):
        found = (found ^ words[first + k]) * np.uint64(BASE)
        found ^= found >> np.uint64(29)
    return found


@dataclass
class TestStrings:
    """The test strings of one length, ordered by bucket, with the items that hold each and the shift table."""

    length: int
    looked_at: int
    shift: np.ndarray
    bucket: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


def _test_strings(length: int, words: Words, of_items: np.ndarray) -> TestStrings:
    """Tables for the items in ``of_items``, whose windows have ``length`` words."""
    looked_at = min(LOOKED_AT, length)
    shift = np.full(1 << SHIFT_BITS, length - looked_at + 1, dtype=np.int8)
    holders: dict[bytes, set[int]] = {}
    place: dict[bytes, int] = {}
    for item in of_items.tolist():
        low, high = words.first[item], words.first[item + 1]
        ends = np.arange(low + looked_at - 1, high)
        seen = _run_hash(words.hash, ends - looked_at + 1, looked_at) >> np.uint64(64 - SHIFT_BITS)
        np.minimum.at(shift, seen, np.maximum(0, low + length - 1 - ends).astype(np.int8))
        for w in range(low, high - length + 1):
            text = words.text[words.start[w]:words.end[w + length - 1]].tobytes()
            holders.setdefault(text, set()).add(item)
            place.setdefault(text, w)
    first = np.array(list(place.values()), dtype=np.int64)
    bucket = _run_hash(words.hash, first, length)
    order = np.argsort(bucket, kind="stable")
    sizes = np.array([len(h) for h in holders.values()], dtype=np.int64)[order]
    held = list(holders.values())
    items = np.array([i for k in order for i in sorted(held[k])], dtype=np.int64)
    first = first[order]
    return TestStrings(length, looked_at, shift, bucket[order], words.start[first], words.end[first + length - 1] - words.start[first],
                       np.r_[0, np.cumsum(sizes)], items)


@dataclass
class Items:
    """A block of benchmark items: their ids in order as text, their words, and tables for each length of test string."""

    ids: list[str]
    text: np.ndarray
    tables: list[TestStrings]


def prepare_items(ids: list[str], texts: pa.Array, window: int = WORDS) -> Items:
    """Search tables for items; ``ids`` may repeat. An item of fewer than ``window`` words is a test string of its own length."""
    names = sorted(set(ids))
    number = {name: k for k, name in enumerate(names)}
    of_item = np.array([number[i] for i in ids], dtype=np.int64)
    words = split_words(texts)
    lengths = np.minimum(np.diff(words.first), window)
    tables = [_test_strings(int(n), words, np.flatnonzero(lengths == n)) for n in np.unique(lengths[lengths > 0])]
    for t in tables:
        t.items = of_item[t.items]
    return Items(names, words.text, tables)


def _possible_starts(words: Words, strings: TestStrings) -> np.ndarray:
    """The words at which a test string may begin: where the shift table stops a cursor."""
    n, back = strings.length, strings.looked_at - 1
    low, high = words.first[:-1] + n - 1, words.first[1:]
    cursors = -(-np.maximum(high - low, 0) // CURSOR_WORDS)
    number = np.arange(cursors.sum()) - np.repeat(np.cumsum(cursors) - cursors, cursors)
    at = np.repeat(low, cursors) + number * CURSOR_WORDS
    until = np.minimum(at + CURSOR_WORDS, np.repeat(high, cursors))
    stops = [at[:0]]
    while len(at):
        jump = strings.shift[_run_hash(words.hash, at - back, back + 1) >> np.uint64(64 - SHIFT_BITS)]
        stops.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        at, until = at[at < until], until[at < until]
    return np.concatenate(stops) - n + 1


def _same_text(a: np.ndarray, a_start: np.ndarray, b: np.ndarray, b_start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the bytes of ``a`` and ``b`` are equal, for each pair of starts and size."""
    same = np.zeros(len(size), dtype=bool)
    pairs = max(1, COMPARED_BYTES // int(size.max(initial=1)))
    for low in range(0, len(size), pairs):
        part = slice(low, low + pairs)
        begin = np.cumsum(size[part]) - size[part]
        within = np.arange(size[part].sum()) - np.repeat(begin, size[part])
        equal = a[np.repeat(a_start[part], size[part]) + within] == b[np.repeat(b_start[part], size[part]) + within]
        same[part] = np.logical_and.reduceat(equal, begin)
    return same


def _occurrences(words: Words, items: Items, strings: TestStrings) -> tuple[np.ndarray, np.ndarray]:
    """(first word, number of the test string) of every occurrence."""
    start = _possible_starts(words, strings)
    bucket = _run_hash(words.hash, start, strings.length)
    low, high = np.searchsorted(strings.bucket, bucket), np.searchsorted(strings.bucket, bucket, side="right")
    found = [(start[:0], low[:0])]
    while len(start := start[low < high]):
        low, high = low[low < high], high[low < high]
        size = words.end[start + strings.length - 1] - words.start[start]
        fits = np.flatnonzero(size == strings.size[low])
        fits = fits[_same_text(words.text, words.start[start[fits]], items.text, strings.start[low[fits]], size[fits])]
        found.append((start[fits], low[fits]))
        low = low + 1
    return tuple(np.concatenate(part) for part in zip(*found))


def _search(words: Words, items: Items) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Whether each word is part of an occurrence, and the numbers of the items found in each text."""
    edges = np.zeros(len(words.start) + 1, dtype=np.int64)
    found: dict[int, list[np.ndarray]] = {}
    for strings in items.tables:
        start, string = _occurrences(words, items, strings)
        edges += np.bincount(start, minlength=len(edges)) - np.bincount(start + strings.length, minlength=len(edges))
        row = np.searchsorted(words.first, start, side="right") - 1
        for r, s in np.unique(np.stack([row, string]), axis=1).T.tolist():
            found.setdefault(r, []).append(strings.items[strings.first_item[s]:strings.first_item[s + 1]])
    return np.cumsum(edges)[:-1] > 0, {r: np.unique(np.concatenate(parts)) for r, parts in found.items()}


FOUND = "n_words long, n_hit long, spans array<struct<first:long,last:long>>, items array<string>"


def _with_passages(documents: DataFrame, items: Items) -> DataFrame:
    """Add the passages of one block of items to (id, text, n_words, n_hit, spans, items)."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                words = split_words(batch.column(1))
                hit, found = _search(words, shared.value)
                before = batch.column(5).to_pylist()
                for row in np.flatnonzero([bool(b) for b in before]).tolist():
                    for span in batch.column(4)[row].as_py():
                        hit[words.first[row] + span["first"]:words.first[row] + span["last"] + 1] = True
                named = [sorted({*(before[r] or ()), *(shared.value.ids[i] for i in found.get(r, ()))}) for r in range(batch.num_rows)]
                n_words = np.diff(words.first)
                edge = np.zeros(len(hit) + 1, dtype=bool)
                edge[words.first] = True
                first = np.flatnonzero(hit & (edge[:-1] | ~np.r_[False, hit[:-1]]))
                last = np.flatnonzero(hit & (edge[1:] | ~np.r_[hit[1:], False]))
                row = np.searchsorted(words.first, first, side="right") - 1
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.first), pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(first - words.first[row]), pa.array(last - words.first[row])], names=["first", "last"]))
                n_hit = np.diff(np.r_[0, np.cumsum(hit)][words.first])
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                                                  spans, pa.array(named, pa.list_(pa.string()))], names=batch.schema.names)

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(searched, f"id {kind}, text string, {FOUND}")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = WORDS) -> DataFrame:
    """One row per document: ``id_col``, n_words, n_hit, spans and items.

    A document shares a passage with an item when ``window`` consecutive words of
    the item occur in it, or the whole item if that has fewer words. Words are runs
    of digits, letters and non-ASCII characters; the case of A to Z and what stands
    between words do not matter. ``n_hit`` counts the words inside such passages,
    ``spans`` holds the numbers of their first and last words from 0, and ``items``
    the ids of the items as text, in order, each once. Null and empty texts have no
    words and no passages; items without an id or words are not looked for.
    Repeated rows stay. Other columns are not read.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[
        F.lit(None).cast(f.split(" ", 1)[1]).alias(f.split(" ", 1)[0]) for f in FOUND.split(", ")])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        found = _with_passages(found, prepare_items(part["id"].to_pylist(), part["text"].combine_chunks(), window))
        if block + 1 < blocks:
            found = stored(found, "benchmark-passages")
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "spans", "items")
