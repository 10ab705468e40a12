"""Exact deduplication by naming blocks of text.

Every text is cut into blocks of a fixed size. The distinct blocks are sorted
and named by integers; then pairs of neighbouring names are sorted and named in
turn, until each document has one name. Two documents get the same name exactly
when their texts are equal, as names are given to contents, not to hashes.

Only the distinct blocks travel with their text, and they are combined in each
task first, so thousands of copies cost no more than one. Documents are matched
to block names by a 128-bit fingerprint, after checking that no fingerprint
stands for two different blocks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import fingerprint, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_CHARS = 8192


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _named(contents: DataFrame) -> DataFrame:
    """The distinct rows, each with an integer ``name`` given in sorted order."""
    return (contents.distinct().sortWithinPartitions(*contents.columns)
            .withColumn("name", F.monotonically_increasing_id()))


def _block_names(texts: DataFrame, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """Documents as (row, id, sha256, marks of their blocks), and the name of each mark."""
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    for attempt in count():
        def mark(block: Column) -> Column:
            return fingerprint(F.struct(block, F.lit(attempt)))
        names = stored(_named(texts.select(F.explode(blocks).alias("block")))
                       .select(mark(F.col("block")).alias("mark"), "name"), "block-names")
        if names.groupBy("mark").count().where("count > 1").isEmpty():
            rows = texts.select(F.monotonically_increasing_id().alias("row"), "id",
                                F.sha2("text", 256).alias("sha256"), F.transform(blocks, mark).alias("marks"))
            return stored(rows, "documents-in-blocks"), names


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per input row: ``id_col``, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after ``normalised``. Of equal texts
    the row with the smallest id is kept; rows without an id come last, and of
    rows that repeat an id one is kept. Null texts count as empty, and empty
    texts are copies of each other. Other columns are not read.
    """
    texts = documents.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    rows, names = _block_names(texts, block_chars)
    parts = stored(rows.select("row", F.size("marks").alias("n"), F.posexplode("marks").alias("pos", "mark"))
                   .join(names, "mark").select("row", "n", "pos", "name"), "level-0")
    whole = parts.where("n = 1").select("row", F.lit(0).alias("level"), "name")
    for level in count(1):
        parts = parts.where("n > 1")
        if parts.isEmpty():
            break
        even = F.col("pos") % 2 == 0
        pairs = parts.groupBy("row", F.ceil(F.col("n") / 2).alias("n"), F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"))
        names = stored(_named(pairs.select("left", "right")), f"pair-names-{level}")
        parts = stored(pairs.join(names, ["left", "right"]).select("row", "n", "pos", "name"), f"level-{level}")
        whole = whole.unionByName(parts.where("n = 1").select("row", F.lit(level).alias("level"), "name"))

    named = stored(rows.select("row", "id", "sha256").join(whole, "row"), "document-names")
    groups = stored(named.groupBy("level", "name").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha256").alias("text_sha256"))
