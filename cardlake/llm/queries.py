"""The corpus operations applied to a folder of tables: one function of (spark, folder) each.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding, label) and ``benchmark`` (item_id, text). Every function reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.bpe import encode_texts
from cardlake.llm.collocations import mine_phrases
from cardlake.llm.decontamination import find_benchmark_passages
from cardlake.llm.embedding_dedup import near_vectors
from cardlake.llm.exact_dedup import exact_copies
from cardlake.llm.hard_negatives import hard_negatives
from cardlake.llm.html_text import extract_main_text
from cardlake.llm.language import identify_languages
from cardlake.llm.line_dedup import drop_repeated_lines
from cardlake.llm.mixing import mix_sources
from cardlake.llm.near_dedup import near_copies
from cardlake.llm.privacy import KINDS, find_personal_data
from cardlake.llm.toxicity import score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, from its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy that stays and the size of its group of equal texts."""
    return exact_copies(table(spark, folder, "documents"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its line counts and the hash of its text without lines that an earlier document holds."""
    cut = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or left out so that small sources gain weight, in random order."""
    return mix_sources(table(spark, folder, "documents"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out to measure the accuracy."""
    held_out = fold(5) == 0
    scores = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, and hashes of its token ids and of the decoded text."""
    encoded = encode_texts(table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out to measure the accuracy."""
    held_out = fold(4) == 2
    found = identify_languages(table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its class of near copies, which shares four fifths of its five-word runs."""
    return near_copies(table(spark, folder, "documents"))


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector with the number of vectors close to it and its connected component."""
    return near_vectors(table(spark, folder, "embeddings"))


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the number of addresses, card and phone numbers in it, and the places of all personal data."""
    found = find_personal_data(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *[number(kind) for kind in KINDS[:4]], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with how many of its words lie in passages of benchmark items, and of which items."""
    found = find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and each of its nearest of the same label, the nearest of other labels.

    A seventh of the vectors count under the next label, as if labelled by mistake, so that close vectors differ in label.
    """
    mislabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, folder, "embeddings").withColumn("label", mislabelled), F.col("vec_id") % 100 == 0)


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words meet far more often than by chance."""
    return mine_phrases(table(spark, folder, "documents"))
