"""Drop lines that another document already holds, keeping the first document's.

Lines are compared by hashes. The hashes are range-partitioned and sorted by
document and position, so the first occurrence of each line comes first and the
rest stream past it. A line that very many documents share is spread over
slices of the documents; the first occurrences of the slices are compared in a
second, much smaller step. What comes out is a bitmap per document of the lines
to keep, not text: the text is read once more and cut by its bitmap.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHARS = 10
SLICES = 256
WORD = 64


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))


def keep_bitmaps(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = MIN_CHARS) -> DataFrame:
    """Bitmaps of the lines to keep, for documents that lose any: id, version of the text, ``keep``.

    ``keep`` maps the number of a group of 64 lines to its bits, lowest first;
    groups that lose no line are left out.
    """
    lines = _texts(documents, id_col, text_col).select(
        "id", "version", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    hashes = stored(keyed.select("id", "version", "pos", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"),
                                 F.pmod(F.xxhash64("id"), F.lit(SLICES)).cast("short").alias("slice")), "line-hashes")

    in_slice = Window.partitionBy("a", "b", "slice").orderBy("id", "pos")
    streamed = hashes.repartitionByRange("a", "b", "slice").withColumn("first", F.first("id").over(in_slice))
    is_first = F.col("id").eqNullSafe(F.col("first"))
    overall = Window.partitionBy("a", "b").orderBy("id")
    later = streamed.where(is_first).withColumn("first", F.first("id").over(overall)).where(~is_first)
    dropped = streamed.where(~is_first).unionByName(later)

    words = dropped.groupBy("id", "version", F.floor(F.col("pos") / WORD).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD})"))).alias("bits"))
    return words.groupBy("id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """All columns of ``documents``, the text without its repeated lines, then n_lines and n_dropped.

    A line of at least ``min_chars`` code points (see ``line_key``) found in two
    or more documents stays only in the one with the smallest id, there at every
    position. Rows that share an id count as one document; a missing id counts
    as the smallest. A null or empty text is one empty line and comes back
    empty. Input columns named n_lines or n_dropped are replaced.
    """
    bitmaps = keep_bitmaps(documents, id_col, text_col, min_chars)
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_col])
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(others.alias("others"), F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    joined = rows.alias("d").join(bitmaps.alias("m"), F.col("d.id").eqNullSafe(F.col("m.id"))
                                  & (F.col("d.version") == F.col("m.version")), "left").select("others", "text", "keep")
    lines = F.split("text", "\n", -1)
    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / WORD).cast("int")),
                         lambda word: F.coalesce(F.try_element_at("keep", word), F.lit(-1).cast("long")))
    cut = joined.withColumn("groups", F.when(F.col("keep").isNotNull(), groups))
    kept = F.expr(f"filter(split(text, '\\n', -1), (line, i) -> (shiftrightunsigned(groups[i div {WORD}], i % {WORD}) & 1) = 1)")
    cut = cut.withColumn("kept", F.when(F.col("keep").isNotNull(), kept))
    whole = F.col("kept").isNull()
    columns = [F.when(whole, F.col("text")).otherwise(F.array_join("kept", "\n")).alias(c) if c == text_col
               else F.col("others").getField(c).alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.size(lines).cast("long")
    return cut.select(*columns, n_lines.alias("n_lines"),
                      F.when(whole, F.lit(0)).otherwise(n_lines - F.size("kept")).cast("long").alias("n_dropped"))
