"""Identify languages with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
the text's character n-grams tells which half of the languages it belongs to.
A text gets the language whose codeword costs the least, each bit weighing by
the loss of its classifier's margin, so an unsure bit counts little and a wrong
one can be outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import uniform
from cardlake.llm.ngrams import ngram_buckets

SIZES = (1, 3)
BITS = 11
EXAMPLES = 3000
UNKNOWN = "und"
UNSURE = 0.6


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to 7 languages get every way to split them in two. More get about ten bits
    per doubling, from the random draw whose closest two words differ most.
    """
    if n <= 7:
        splits = [s for s in product((-1, 1), repeat=n) if s[0] == 1 and -1 in s] or [(1,) * n]
        return np.array(splits, dtype=float).T
    rng = np.random.default_rng(seed)
    draws = rng.choice([-1.0, 1.0], size=(200, n, int(10 * np.ceil(np.log2(n)))))
    closest = [(c @ c.T - 2 * c.shape[1] * np.eye(n)).max() for c in draws]
    return draws[int(np.argmin(closest))]


def describe(text: str) -> np.ndarray:
    """Square roots of the shares of the text's n-gram buckets, for each n-gram size."""
    shares = []
    for n in SIZES:
        counts = np.zeros(1 << BITS)
        for grams in ngram_buckets(text, n, BITS):
            counts += np.bincount(grams, minlength=1 << BITS)
        shares.append(np.sqrt(counts / max(counts.sum(), 1)))
    return np.concatenate(shares).astype(np.float32)


def fit_bits(x: np.ndarray, codes: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic classifiers, one column of weights per bit, with the intercept last."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    codes = codes.astype(np.float32)
    w, m, v = np.zeros((3, x.shape[1], codes.shape[1]), dtype=np.float32)
    for step in range(1, steps + 1):
        margins = np.clip(codes * (x @ w), -50, 50)
        g = -x.T @ (codes / (1 + np.exp(margins))) / len(x) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return w


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of margins the language with the least total loss, and its share of the likelihood."""
    loss = np.logaddexp(0, -margins[:, None, :] * codes[None]).sum(axis=2)
    likelihood = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), likelihood.max(axis=1) / likelihood.sum(axis=1)


def _examples(texts: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Up to about ``EXAMPLES`` described texts, equally many of each language as far as there are."""
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return np.zeros((0, 0)), []
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, EXAMPLES / len(sizes) / n)])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["lang", "x"])

    drawn = texts.where(uniform(F.col("id"), F.col("text")) < share[F.col("lang")]).select("lang", "text")
    found = drawn.mapInArrow(features, "lang string, x binary").toArrow()
    return np.stack([np.frombuffer(x.as_py(), np.float32) for x in found["x"]]) if len(found) else np.zeros((0, 0)), found["lang"].to_pylist()


def identify_languages(documents: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``id_col``, lang_pred, score (0 to 1) and ambiguous for every row of ``documents``.

    Learns from rows that have a language and meet ``learn_from``; at most about
    ``EXAMPLES`` texts, drawn at random in each language. A text that is null or
    has no letter gets ``und`` and score 0, as does every text when there is
    nothing to learn from. A score below ``UNSURE`` marks a text as ambiguous.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    learns = F.col(lang_col).isNotNull() & (F.coalesce(learn_from, F.lit(False)) if learn_from is not None else F.lit(True))
    x, langs = _examples(documents.where(learns & text.rlike(r"\p{L}")).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text")))
    known = sorted(set(langs))
    texts = documents.select(F.col(id_col), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    if not known:
        return texts.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    codes = codewords(len(known))
    weights = fit_bits(x, codes[[known.index(lang) for lang in langs]])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = part.column(1).to_pylist()
                described = np.stack([describe(t or "") for t in texts])
                best, score = decode(described @ weights[:-1] + weights[-1], codes)
                lang = [known[b] if t else UNKNOWN for b, t in zip(best, texts, strict=True)]
                score = np.where([bool(t) for t in texts], score, 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang, pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(predict, f"id {kind}, lang_pred string, score double").select(
        F.col("id").alias(id_col), "lang_pred", "score", (F.col("score") < UNSURE).alias("ambiguous"))
