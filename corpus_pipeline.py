"""Turn a folder of raw documents into a tokenised training corpus.

Toxic documents go, lines that another document holds go, of near copies one
document stays, small sources gain weight, and the texts are encoded. Each stage
takes (spark, documents, folder) and returns the documents it keeps; what it
returns is stored before the next stage reads it. ``folder`` holds ``labels``,
which the toxicity stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.bpe import encode_texts
from cardlake.llm.common import stored
from cardlake.llm.line_dedup import drop_repeated_lines
from cardlake.llm.mixing import mix_sources
from cardlake.llm.near_dedup import near_copies
from cardlake.llm.queries import table
from cardlake.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are likelier clean than toxic."""
    toxic = score_toxicity(docs, table(spark, folder, "labels")).where("score >= 0.5")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds."""
    cut = drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return docs.join(near_copies(docs).where("not kept"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in random order, those of small sources repeated and some of large ones left out."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document and the text they decode to."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
