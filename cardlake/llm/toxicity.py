"""Score texts for toxicity, learning from confirmed toxic examples and unlabelled text.

Clean examples are not needed: unlabelled text is a mixture of clean and toxic
text, and the share of toxic text in it (the class prior) is used to take the
toxic part out again. This is done twice. For every hashed 7-gram of characters,
the documents that hold it give its log ratio between toxic and clean text, with
the clean share estimated as ``(unlabelled - prior * toxic) / (1 - prior)``. A
document is then described by how many of its n-grams reach each of a few
ratios, and a logistic classifier over these counts is trained with the
non-negative positive-unlabelled risk: when the estimated risk on clean text
falls below zero, which only overfitting can do, the step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored
from cardlake.llm.ngrams import ngram_buckets

GRAM = 7
BITS = 20
LEAST_TOXIC = 4
PSEUDO = 3
RATIOS = np.array([0.5, 1.0, 1.5, 2.0, 3.0])
CONFIRMED = 20_000
UNLABELLED = 40_000


def _gram_documents(texts: DataFrame) -> DataFrame:
    """(bucket, toxic, n): in how many confirmed toxic and in how many learning texts each n-gram bucket occurs."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), dtype=np.int64)
        last = np.zeros(1 << BITS, dtype=np.int64)
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                mine = [_distinct(g, last) for g in ngram_buckets(text.as_py(), GRAM, BITS)]
                grams = mine[0] if len(mine) == 1 else np.unique(np.concatenate(mine)) if mine else []
                counts[1, grams] += 1
                counts[0, grams] += toxic
        buckets = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts[0, buckets]), pa.array(counts[1, buckets])], names=["bucket", "toxic", "n"])

    return texts.select("toxic", "text").mapInArrow(held, "bucket long, toxic long, n long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))


def _distinct(grams: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Each bucket once: the places where it was written last. ``last`` is scratch space."""
    places = np.arange(len(grams))
    last[grams] = places
    return grams[last[grams] == places]


def _log_ratios(gram_documents: DataFrame, n_toxic: int, n: int, prior: float) -> np.ndarray:
    """Per bucket, the log ratio of its share of toxic texts to its estimated share of clean texts; 0 where that is too low to tell."""
    toxic = F.col("toxic") / n_toxic
    clean = F.greatest(F.col("n") / n - prior * toxic, F.lit(0.0)) / (1 - prior)
    ratio = F.log((toxic + PSEUDO / n_toxic) / (clean + PSEUDO / n_toxic)).cast("float")
    telling = gram_documents.where(f"toxic >= {LEAST_TOXIC}").select("bucket", ratio.alias("ratio")).where(F.col("ratio") > float(RATIOS[0]))
    found = telling.toArrow()
    ratios = np.zeros(1 << BITS, dtype=np.float32)
    ratios[found["bucket"].to_numpy()] = found["ratio"].to_numpy()
    return ratios


def _described(texts: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Each text's log counts of n-grams above each ratio, and its log length."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(1 << BITS, dtype=np.int64)
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(RATIOS) + 1))
            for row, text in zip(rows, batch.column(batch.num_columns - 1), strict=True):
                text = text.as_py()
                for grams in ngram_buckets(text, GRAM, BITS):
                    telling = grams[ratios[grams] > RATIOS[0]]
                    row[:-1] += (ratios[_distinct(telling, last)][:, None] > RATIOS).sum(axis=0)
                row[-1] = len(text)
            found = pa.FixedSizeListArray.from_arrays(pa.array(np.log1p(rows).ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "x"])

    kept = [f for f in texts.schema if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", x array<double>"
    return texts.select(*[f.name for f in kept], "text").mapInArrow(describe, schema)


def _matrix(described: DataFrame) -> np.ndarray:
    """The descriptions of a bounded number of texts, one a row."""
    return described.select("x").toArrow()["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(RATIOS) + 1)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic classifier with the least non-negative positive-unlabelled risk."""
    x = np.vstack([positive, unlabelled])
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.hstack([(x - mean) / spread, np.ones((len(x), 1))])
    p = np.r_[np.full(len(positive), 1 / len(positive)), np.zeros(len(unlabelled))]
    u = np.r_[np.zeros(len(positive)), np.full(len(unlabelled), 1 / len(unlabelled))]
    w, m, v = np.zeros((3, x.shape[1]))
    for step in range(1, steps + 1):
        f = x @ w
        s = 1 / (1 + np.exp(-np.clip(f, -500, 500)))
        on_clean = u * s - prior * p * s
        risk_on_clean = (u - prior * p) @ np.logaddexp(0, f)
        g = x.T @ (prior * p * (s - 1) + on_clean if risk_on_clean >= 0 else -on_clean) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    weights = w[:-1] / spread
    return weights, float(w[-1] - weights @ mean)


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, from 0.5 on likelier toxic) for every row of ``documents``.

    ``labels`` has ``id_col`` and toxic (0, 1 or null); ``learn_from`` is a
    condition on ``id_col`` that rows must meet to be learnt from. At most
    ``CONFIRMED`` toxic examples are used. The n-gram statistics cover all
    learning texts; the final classifier of a few weights is fitted on at most
    ``UNLABELLED`` of them. Null texts count as empty. Without a toxic example
    every score is 0. Other columns are not read.
    """
    learns = F.coalesce(learn_from, F.lit(False)) if learn_from is not None else F.lit(True)
    labels = labels.where(learns & F.col(id_col).isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0]
    examples = labels.where("toxic = 1").select(id_col).distinct().orderBy(F.xxhash64(id_col)).limit(CONFIRMED).toPandas()[id_col]
    texts = documents.select(F.col(id_col), learns.alias("learns"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if not prior:
        return texts.select(id_col, F.lit(0.0).alias("score"))
    prior = min(prior, 0.9)

    texts = _with_flag(texts, id_col, np.sort(examples.to_numpy()))
    learning = texts.where("learns")
    size = learning.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not size["toxic"]:
        return texts.select(id_col, F.lit(0.0).alias("score"))
    ratios = _log_ratios(_gram_documents(learning), size["toxic"], size["n"], prior)
    described = stored(_described(texts, ratios), "toxicity-features")
    learning = described.where("learns")
    positive = _matrix(learning.where("toxic = 1"))
    unlabelled = _matrix(learning.where(F.pmod(F.xxhash64(id_col), F.lit(size["n"])) < UNLABELLED).limit(2 * UNLABELLED))
    weights, intercept = fit_positive_unlabelled(positive, unlabelled, prior)
    total = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(intercept))
    return described.select(id_col, (1 / (1 + F.exp(-total))).alias("score"))


def _with_flag(texts: DataFrame, id_col: str, examples: np.ndarray) -> DataFrame:
    """Add ``toxic``: 1 for the confirmed examples, a bounded set of ids."""
    ids = texts.sparkSession.createDataFrame([(x,) for x in examples.tolist()], texts.select(id_col).schema)
    flags = F.broadcast(ids.select(F.col(id_col).alias("example")))
    return texts.join(flags, F.col(id_col) == F.col("example"), "left").select(
        id_col, "learns", F.col("example").isNotNull().cast("int").alias("toxic"), "text")
