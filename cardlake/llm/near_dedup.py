"""Find near-duplicate texts by ProbMinHash signatures, banding and exact verification.

A text is a weighted set of five-word shingles. Each shingle sends out arrivals
of a Poisson process whose rate is its weight; every arrival lands in one of the
signature's registers, which keeps the shingle that came first. Once all
registers hold earlier arrivals than a shingle's next one could be, that shingle
is done, so long texts cost little more than one arrival per shingle. Two texts
agree in a register with their probability Jaccard similarity.

Texts that agree in all registers of a band, directly or through other texts,
form a group, and in a group every two texts of similar size are compared. Large
groups are dealt out in blocks of texts, so that each pair of blocks is a piece of
work of its own. Two texts are linked only if their sets of shingles really
overlap by the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.bits import is_set, spread_bits
from cardlake.llm.common import stored
from cardlake.llm.components import connected_components

WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 22
BITS = 26
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled into one that looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``WORDS`` words; a shorter text is a single run."""
    n = max(len(words) - WORDS + 1, min(len(words), 1))
    found = np.zeros(n, dtype=np.uint64)
    for k in range(min(WORDS, len(words))):
        found = _mixed(found * STEP + words[k:k + n] + np.uint64(1))
    return found


def prob_min_hash(items: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """For each register the item whose arrival there came first."""
    first = np.full(registers, np.inf)
    signature = np.zeros(registers, dtype=np.uint64)
    time, live, arrival = np.zeros(len(items)), np.arange(len(items)), 0
    while len(live):
        several = max(1, registers // len(live))
        number = np.arange(arrival, arrival + several, dtype=np.uint64)
        random = _mixed(items[live][:, None] + (number + np.uint64(1)) * STEP)
        waits = -np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52)
        times = time[live][:, None] + np.cumsum(waits, axis=1) / weights[live][:, None]
        into = (_mixed(random) % np.uint64(registers)).astype(np.int64)
        item, k = np.nonzero(times < first[into])
        at, into = times[item, k], into[item, k]
        latest_first = np.argsort(-at, kind="stable")
        first[into[latest_first]] = at[latest_first]
        signature[into[latest_first]] = items[live[item[latest_first]]]
        time[live] = times[:, -1]
        live = live[time[live] < first.max()]
        arrival += several
    return signature


def _words(text: Column) -> Column:
    """The words of a text, in lower case and split at white space."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")


def _hashed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, words, node): hashes of the words, and a 128-bit name of their sequence."""
    words = documents.select(F.col(id_col).alias("id"), F.transform(_words(F.col(text_col)), lambda w: F.xxhash64(w)).alias("words"))
    return words.withColumn("node", F.unhex(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(s), "words")), 16, "0") for s in (0, 1)])))


def _signatures(texts: DataFrame) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in batch.column(2):
                items, counts = np.unique(shingles(words.values.to_numpy().view(np.uint64)), return_counts=True)
                found.append(prob_min_hash(items, 1 + np.log(counts), BANDS * ROWS).astype("<u4").tobytes() if len(items) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["id", "node", "signature"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "node", "words").mapInArrow(signed, f"id {kind}, node binary, signature binary")


def _bands(signatures: DataFrame) -> DataFrame:
    """(band, node): for each band a hash of its registers."""
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.stack([np.frombuffer(s.as_py(), "<u4") for s in batch.column(1)]).astype(np.uint64)
            for k in range(BANDS):
                band = np.full(len(registers), k, dtype=np.uint64)
                for r in range(k * ROWS, (k + 1) * ROWS):
                    band = _mixed(band * STEP + registers[:, r])
                yield pa.RecordBatch.from_arrays([pa.array(band.view(np.int64)), batch.column(0)], names=["band", "node"])

    return signatures.select("node", "signature").mapInArrow(banded, "band long, node binary")


def _groups(bands: DataFrame) -> DataFrame:
    """(node, group) for the nodes that share a band with another; nodes joined by shared bands have the same group."""
    several = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = stored(bands.join(several, "band", "left_semi"), "shared-bands")
    first = shared.groupBy("band").agg(F.min("node").alias("first"))
    found = stored(connected_components(shared.join(first, "band").select("node", "first")), "groups").toDF("node", "group")
    return found.union(found.select("group", "group").distinct())


def _shingle_sets(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(group, node, shingles) for each text that is in a group.

    Most texts are in none. Their words are left out by a table of bits before the join with the groups, so they are not shuffled.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(1 << BITS))
    grouped = spread_bits(groups, bit, BITS)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_set(grouped, batch.column(2).to_numpy())))
            found = [np.unique(shingles(w.values.to_numpy().view(np.uint64)).astype(np.uint32)).view(np.int32) for w in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["node", "shingles"])

    found = texts.select("node", "words", bit.alias("bit")).mapInArrow(sets, "node binary, shingles array<int>")
    return found.join(groups, "node").dropDuplicates(["node"]).select("group", "node", "shingles")


def _dealt(sets: DataFrame, similarity: float) -> DataFrame:
    """(group, place, side, node, shingles): each text at every place where it meets others of its group.

    Sets that overlap by ``similarity`` differ in size by that factor at most, so
    a text meets the texts of its own level of size and of the two next to it. A
    level is cut into blocks. At a place either one block meets itself, with side
    0, or two blocks meet, with sides -1 and 1. A small group has one place.
    """
    size, width = F.size("shingles"), 1e-6 - math.log(similarity)  # a little wider, against rounding
    sets = sets.withColumn("level", F.floor(F.log(size) / width))

    def blocks(texts: Column, held: Column) -> Column:
        return F.ceil(F.greatest(texts / BLOCK_TEXTS, held / BLOCK_SHINGLES)).cast("int")

    levels = sets.groupBy("group", "level").agg(F.count("*").alias("texts"), F.sum(size).alias("held"))
    groups = levels.groupBy("group").agg(blocks(F.sum("texts"), F.sum("held")).alias("all"), F.map_from_entries(
        F.collect_list(F.struct("level", blocks(F.col("texts"), F.col("held"))))).alias("blocks"))
    level, own = F.col("level"), F.pmod(F.xxhash64("node"), F.col("blocks")[F.col("level")]).cast("int")

    def meet(step: int) -> Column:
        """The places shared with the blocks of the level ``step`` above."""
        def place(_: Column, other: Column) -> Column:
            mine, its = F.struct(level.alias("level"), own.alias("block")), F.struct((level + step).alias("level"), other.alias("block"))
            side = F.when(mine < its, -1).when(mine > its, 1).otherwise(0)
            return F.struct(F.struct(F.least(mine, its).alias("a"), F.greatest(mine, its).alias("b")).alias("place"), side.alias("side"))

        return F.transform(F.array_repeat(F.lit(0), F.coalesce(F.col("blocks")[level + step], F.lit(0))), place)

    nowhere = F.struct(F.lit(0).cast("long").alias("level"), F.lit(0).alias("block"))
    only = F.array(F.struct(F.struct(nowhere.alias("a"), nowhere.alias("b")).alias("place"), F.lit(0).alias("side")))
    places = F.when(F.col("all") == 1, only).otherwise(F.concat(meet(-1), meet(0), meet(1)))
    return sets.join(groups, "group").select("group", "node", "shingles", F.inline(places))


def _shared_shingles(sets: pa.ListArray) -> np.ndarray:
    """For every two sets the number of shingles they share."""
    n = len(sets)
    _, item, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    holder = np.repeat(np.arange(n), np.diff(sets.offsets.to_numpy()))
    order = np.argsort(item, kind="stable")
    order = order[holders[item[order]] > 1]
    holder, item = holder[order], (np.cumsum(holders > 1) - 1)[item[order]]
    shared = np.zeros((n, n))
    for start in range(0, int((holders > 1).sum()), 4096):
        part = slice(*np.searchsorted(item, (start, start + 4096)))
        held = np.zeros((n, item[part][-1] - start + 1), np.float32)
        held[holder[part], item[part] - start] = 1
        shared += held @ held.T
    return shared


def _linked(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the texts that meet at a place: (node, first, n_links) for each linked one, where ``first`` names those linked there."""
    def link(met: pa.Table) -> pa.Table:
        side, sets = met["side"].to_numpy(), met["shingles"].combine_chunks()
        shared, size = _shared_shingles(sets), np.diff(sets.offsets.to_numpy())
        links = (shared >= similarity * (size[:, None] + size - shared)) & (side[:, None] + side == 0)
        np.fill_diagonal(links, False)
        first, before = np.arange(len(side)), None
        while before is None or (first != before).any():
            before, first = first, np.minimum(first, np.where(links, first, len(side)).min(axis=1))
        n_links = links.sum(axis=1)
        found = pa.table({"node": met["node"], "first": met["node"].take(pa.array(first)), "n_links": pa.array(n_links, pa.int64())})
        return found.filter(pa.array(n_links > 0))

    return link


def near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``id_col``, class_id, class_size, n_links and kept.

    Texts with the same words in the same order, in any case, are copies. Other
    texts are linked when their sets of shingles have a Jaccard similarity of at
    least ``similarity``. ``n_links`` counts the verified links of a text to
    different texts. Linked texts and copies form a class, named by its smallest
    id, which is the one kept. Texts without words, null ones included, are
    copies of each other. Ids should not repeat; rows that repeat one are all
    kept or all dropped. Other columns are not read.
    """
    texts = _hashed_texts(documents, id_col, text_col)
    signatures = stored(_signatures(texts), "signatures")
    distinct = signatures.groupBy("node").agg(F.first("signature").alias("signature")).where("signature is not null")
    groups = _groups(stored(_bands(distinct), "bands"))
    sets = stored(_shingle_sets(texts, stored(groups, "grouped-texts")), "shingle-sets")
    met = _dealt(sets, similarity).groupBy("group", "place").applyInArrow(_linked(similarity), "node binary, first binary, n_links long")
    links = stored(met, "links")

    n_links = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("node", "first"))
    members = stored(signatures.select("id", "node").join(components, "node", "left").join(n_links, "node", "left").select(
        "id", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "members")
    classes = stored(members.groupBy("component").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")), "classes")
    return members.join(classes, "component").select(
        F.col("id").alias(id_col), "class_id", "class_size", "n_links", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
