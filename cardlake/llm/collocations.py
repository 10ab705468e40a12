"""Mine the phrases of a corpus by growing relations of occurrences, one word at a time.

The relation of a length holds, for every text, the sorted positions at which a
frequent phrase of that length occurs, and the ids of those phrases. Occurrences at
adjacent positions overlap in all but one word each, so merging the relation with
itself gives all candidates that are one word longer. They are counted by id over the
whole corpus, and the rare ones leave the relation, which is written out before the
next step.

Most candidates are rare, so only their ids are counted, each with the number of one
part of the relation that holds it. What a frequent one is made of is then looked up
in that part alone. Sets of ids reach the tasks as a table of bits with a fixed size.
A rare phrase whose bit is set stays in the relation a step longer, but is never taken
for frequent; no frequent one is lost.
Punctuation and ends of texts take a position, so that phrases do not cross them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.bits import is_set, spread_bits
from cardlake.llm.common import python_batches, stored
from cardlake.llm.words import BASE, slices, text_bytes, word_hashes

LONGEST = 5
LEAST = 100
PHRASES = 2000
BITS = 26
SLICE_BYTES = 512 << 10
BATCH_TEXTS = 1000
HELD_GROUPS = 1 << 18
TOTALS = {"part": "min", "n": "sum"}

BLANK, BREAK = 1, 2
KIND = np.array([BLANK if b in b" \t" else BREAK if b in b".,;:!?\n\v\f\r" else 0 for b in range(256)], dtype=np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

Batches = Iterator[pa.RecordBatch]


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The id of the phrase that two overlapping phrases make."""
    mixed = (a.view(np.uint64) ^ (b.view(np.uint64) >> np.uint64(31))) * np.uint64(BASE) + b.view(np.uint64)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(BASE)).view(np.int64)


def _bit(ids: np.ndarray) -> np.ndarray:
    """The place of each id in a table of bits."""
    return (ids.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)


def _bit_of_id() -> Column:
    """The same for the column ``id``."""
    return F.shiftrightunsigned("id", 64 - BITS)


def _split(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of (lang, text) rows: (text, start, end, id, row, position). A word has another id in another language."""
    raw, begin = text_bytes(batch.column(1))
    kind = KIND[raw]
    in_word = np.r_[False, kind == 0, False]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    start, end = edges[::2], edges[1::2]
    text = LOWER[raw]
    row = np.searchsorted(begin, start, side="right") - 1
    languages = batch.column(0).dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in languages.dictionary.to_pylist()], dtype=np.uint64)
    ids = _joined(word_hashes(text, start, end), seeds[languages.indices.to_numpy()][row])
    pieces = np.cumsum(kind == BREAK, dtype=np.int64)[start] if len(start) else start
    position = np.arange(len(start)) + np.cumsum(np.diff(pieces, prepend=0) > 0)
    first = np.minimum(np.searchsorted(start, begin[:-1]), max(len(start) - 1, 0))
    return text, start, end, ids, row, position - position[first][row] if len(start) else position


def _summed(counted: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The groups of ``counted`` summed up in the task, as ``TOTALS`` says, as long as there are not too many."""
    def summed(batches: Batches) -> Batches:
        held, rows = [], 0
        for batch in counted(batches):
            held, rows = [*held, batch], rows + batch.num_rows
            if rows > HELD_GROUPS:
                held = _sum(held)
                rows = sum(b.num_rows for b in held)
                if rows > HELD_GROUPS // 2:
                    yield from held
                    held, rows = [], 0
        yield from _sum(held) if held else ()

    return summed


def _sum(groups: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """The groups summed up, in the order of their keys: similar keys then lie close together, and compress well on their way."""
    names = groups[0].schema.names
    keys, totals = [name for name in names if name not in TOTALS], [name for name in names if name in TOTALS]
    summed = pa.Table.from_batches(groups).group_by(keys).aggregate([(name, TOTALS[name]) for name in totals]).rename_columns([*keys, *totals])
    return summed.sort_by([(key, "ascending") for key in keys]).to_batches()


def _counted_words(batches: Batches) -> Batches:
    """(lang, word, id, n) for the different words of each part of (lang, text) rows."""
    for whole in batches:
        for batch in slices(whole, 1, SLICE_BYTES):
            text, start, end, ids, row, _ = _split(batch)
            different, first, n = np.unique(ids, return_index=True, return_counts=True)
            held = text.tobytes()
            words = [held[s:e] for s, e in zip(start[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[first])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(different), pa.array(n)],
                                             names=["lang", "word", "id", "n"])


def _relation(rows: int, row: np.ndarray, at: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One line for each of ``rows`` texts: the positions and ids of the phrases in it."""
    begin = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(begin, pa.array(at.astype(np.int32))), pa.ListArray.from_arrays(begin, pa.array(ids))], names=["at", "id"])


def _word_occurrences(frequent: Broadcast) -> Callable[[Batches], Batches]:
    """The relation of frequent words of (lang, text) rows."""
    def occurrences(batches: Batches) -> Batches:
        for whole in batches:
            for batch in slices(whole, 1, SLICE_BYTES):
                *_, ids, row, at = _split(batch)
                often = is_set(frequent, _bit(ids))
                yield _relation(batch.num_rows, row[often], at[often], ids[often])

    return occurrences


def _merged(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, position, a, b) of every two phrases at adjacent positions of a text."""
    row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(0)).to_numpy())
    at, ids = batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy()
    adjacent = np.flatnonzero((np.diff(at) == 1) & (np.diff(row) == 0))
    return row[adjacent], at[adjacent], ids[adjacent], ids[adjacent + 1]


def _counted_pairs(batches: Batches) -> Batches:
    """(id, part, n) for the different pairs of overlapping phrases of a relation; ``part`` is one that holds the pair."""
    for batch in batches:
        row, _, a, b = _merged(batch)
        different, first, n = np.unique(_joined(a, b), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(different), batch.column(2).take(pa.array(row[first])), pa.array(n)], names=["id", "part", "n"])


def _halves(places: Broadcast) -> Callable[[Batches], Batches]:
    """(id, a, b) for the pairs of overlapping phrases whose place, of id and part, is set."""
    def halves(batches: Batches) -> Batches:
        for batch in batches:
            row, _, a, b = _merged(batch)
            ids = _joined(a, b)
            here = np.flatnonzero(is_set(places, (_bit(ids) + batch.column(2).to_numpy()[row]) % (1 << BITS)))
            different, first = np.unique(ids[here], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(different), pa.array(a[here][first]), pa.array(b[here][first])], names=["id", "a", "b"])

    return halves


def _longer_occurrences(frequent: Broadcast) -> Callable[[Batches], Batches]:
    """The relation of frequent phrases one word longer than those of the given one."""
    def occurrences(batches: Batches) -> Batches:
        for batch in batches:
            row, at, a, b = _merged(batch)
            ids = _joined(a, b)
            often = is_set(frequent, _bit(ids))
            yield _relation(batch.num_rows, row[often], at[often], ids[often])

    return occurrences


def _stored_relation(rows: DataFrame, occurrences: Callable[[Batches], Batches]) -> DataFrame:
    """The relation that ``occurrences`` makes of ``rows``, written out; ``part`` numbers the parts that it is written in."""
    return stored(rows.mapInArrow(occurrences, "at array<int>, id array<long>").withColumn("part", F.spark_partition_id()), "occurrences")


def _frequent_pairs(occurrences: DataFrame, shorter: DataFrame, least: int) -> DataFrame:
    """The pairs of overlapping phrases that occur at least ``least`` times, as phrases one word longer than those of ``shorter``.

    ``first`` and ``last`` hold how often the first and the last words of a phrase occur, for each number of words.
    """
    counts = stored(occurrences.mapInArrow(_summed(_counted_pairs), "id long, part int, n long").groupBy("id").agg(
        F.min("part").alias("part"), F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")
    places = spread_bits(counts, (_bit_of_id() + F.col("part")) % (1 << BITS), BITS)
    groups = counts.join(occurrences.mapInArrow(_summed(_halves(places)), "id long, a long, b long").distinct(), "id")
    a = shorter.select(F.col("id").alias("a"), "lang", F.col("words").alias("begin"), "first", F.col("n").alias("n_a"))
    b = shorter.select(F.col("id").alias("b"), F.col("words").alias("end"), "last", F.col("n").alias("n_b"))
    found = stored(groups.join(a, "a").join(b, "b").select(
        "id", "lang", F.concat("begin", F.slice("end", -1, 1)).alias("words"), "n", F.concat("first", F.array("n")).alias("first"),
        F.concat("last", F.array("n")).alias("last"), "a", "b", "n_a", "n_b"), "frequent-phrases")
    places.unpersist()
    return found


def _lowest_cut(length: int) -> Column:
    """(score, k, l, r) of the lowest-scoring cut of a phrase of ``length`` words; the score is 1000 * n * total / (l * r), rounded down."""
    def exact(count: Column) -> Column:
        return count.cast("decimal(17,0)")

    cuts = []
    for k in range(1, length):
        left, right = F.col("first")[k - 1], F.col("last")[length - k - 1]
        score = F.call_function("div", exact(F.col("n")) * exact(F.col("total")) * F.lit(1000).cast("decimal(4,0)"), exact(left) * exact(right))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.sort_array(F.array(*cuts))[0]


def _scored(found: DataFrame, length: int, totals: DataFrame, longer: DataFrame | None) -> DataFrame:
    """The phrases of a length with their scores, but for those that occur only inside one of the ``longer`` ones."""
    if longer is not None:
        inside = longer.where("n = n_a").select(F.col("a").alias("id")).union(longer.where("n = n_b").select("b"))
        found = found.join(inside, "id", "left_anti")
    cut = F.col("cut")
    return found.join(totals, "lang").withColumn("cut", _lowest_cut(length)).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), cut["l"].alias("l"), cut["r"].alias("r"),
        F.col("total").alias("n"), cut["score"].alias("score"))


def _scored_phrases(texts: DataFrame, least: int, longest: int) -> list[DataFrame]:
    """The frequent phrases of each length, with their scores."""
    counts = stored(texts.mapInArrow(_summed(_counted_words), "lang string, word string, id long, n long")
                    .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.where(F.col("n") >= least).select(
        "id", "lang", F.array("word").alias("words"), "n", F.array("n").alias("first"), F.array("n").alias("last"))
    often = spread_bits(frequent, _bit_of_id(), BITS)
    occurrences = _stored_relation(texts, _word_occurrences(often))

    scored = []
    for length in range(2, longest + 1):
        often.unpersist()
        shorter, frequent = frequent, _frequent_pairs(occurrences, frequent, least)
        if length > 2:
            scored.append(_scored(shorter, length - 1, totals, frequent))
        if length < longest:
            often = spread_bits(frequent, _bit_of_id(), BITS)
            occurrences = _stored_relation(occurrences, _longer_occurrences(often))
    scored.append(_scored(frequent, longest, totals, None))
    return scored


def mine_phrases(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, longest: int = LONGEST,
                 phrases: int = PHRASES) -> DataFrame:
    """The first ``phrases`` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    Texts are cut into pieces at punctuation and line breaks, and pieces into words at
    blanks and tabs; the case of A to Z does not matter. A phrase has 2 to ``longest``
    words and occurs ``a`` times in its language, at least ``least``, within pieces. It is
    cut in two where the parts, which occur ``l`` and ``r`` times, are most likely to meet
    by chance; ``n`` is the number of words, and the score 1000 times how much more often
    they meet. A phrase that occurs only inside one longer phrase is left out. Ties go to
    the more frequent phrase, then to the first by its bytes. A null language counts as
    ``und``, a null text as empty. Repeated rows count each time. Other columns are not
    read. Words are told apart by a hash of 64 bits.
    """
    with python_batches(documents.sparkSession, BATCH_TEXTS):
        scored = _scored_phrases(documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")), least, longest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.union, scored).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= phrases).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
