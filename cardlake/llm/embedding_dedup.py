"""Find near-duplicate vectors by random-hyperplane hashing and exact cosines.

The signs of a vector against random hyperplanes make a short code; vectors at
a small angle agree on a code with high probability. Several tables of codes are
made, their number following from the wanted recall and the length of the codes
from the number of vectors. Vectors that share a code in any table are compared
exactly, and linked vectors form connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored
from cardlake.llm.components import connected_components

COSINE = 0.9
RECALL = 0.99


def table_sizes(n: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a code and number of tables for ``n`` vectors.

    With one bit more than ``n`` has, unrelated vectors rarely share a code. A
    pair at the threshold shares one in some table with probability ``recall``.
    """
    bits = min(60, max(4, math.ceil(math.log2(max(n, 2))) + 1))
    shared = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - shared))


def _codes(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """(code, rep): each vector's code in each table, with the table's number hashed in."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                lengths = np.array([len(v) for v in part.column(1)])
                for length in np.unique(lengths).tolist():
                    of = part.filter(pa.array(lengths == length))
                    if length not in planes:
                        planes[length] = np.random.default_rng([seed, length]).standard_normal((length, bits * tables)).astype(np.float32)
                    v = np.stack(of.column(1).to_numpy(zero_copy_only=False)).astype(np.float64)
                    v /= np.abs(v).max(axis=1, keepdims=True)
                    signs = (v.astype(np.float32) @ planes[length] > 0).reshape(-1, tables, bits)
                    codes = signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.tile(np.arange(tables, dtype=np.int32), len(codes))), pa.array(codes.ravel()),
                        pa.array(np.repeat(of.column(0).to_numpy(), tables))], names=["table", "code", "rep"])

    return vectors.select("rep", "v").mapInArrow(hashed, "table int, code long, rep long")


def _dot(a: Column, largest_a: Column, b: Column, largest_b: Column) -> Column:
    """The inner product of two vectors, each divided by its largest component, so that no product is too large or too small."""
    products = F.zip_with(a, b, lambda x, y: (x.cast("double") / largest_a) * (y.cast("double") / largest_b))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
                 recall: float = RECALL, seed: int = 0) -> DataFrame:
    """One row per vector: ``id_col`` (an integer), n_links, component_id and kept.

    Two vectors are linked when their cosine in double precision is at least
    ``cosine``; no pair below it is. Equal vectors are linked without being
    paired. Vectors that are null, empty, zero or hold a null or non-finite
    component, and vectors of different lengths, link with nothing. A component
    is named by its smallest id, which is the one kept. Ids must not repeat or be
    null. Other columns are not read.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    given = vectors.select(F.col(id_col).alias("id"), F.when(usable, v).alias("v"))
    valid = given.where("v is not null")
    distinct = stored(valid.groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("size"))
                      .withColumn("largest", F.array_max(F.transform("v", lambda x: F.abs(x.cast("double")))))
                      .withColumn("norm", F.sqrt(_dot(F.col("v"), F.col("largest"), F.col("v"), F.col("largest")))), "distinct-vectors")
    codes = stored(_codes(distinct, *table_sizes(distinct.count(), cosine, recall), seed), "codes")
    pairs = codes.alias("a").join(codes.alias("b"), ["table", "code"]).where("a.rep < b.rep").select(
        F.col("a.rep").alias("a"), F.col("b.rep").alias("b")).distinct()

    def side(name: str) -> DataFrame:
        return distinct.select(F.col("rep").alias(name), F.struct("v", "largest", "norm", "size").alias(f"of_{name}"))

    a, b = F.col("of_a"), F.col("of_b")
    close = ((F.size(a["v"]) == F.size(b["v"])) & (_dot(a["v"], a["largest"], b["v"], b["largest"]) / a["norm"] / b["norm"] >= cosine))
    links = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(close).select(
        "a", "b", a["size"].alias("size_a"), b["size"].alias("size_b")), "links")

    others = links.select(F.col("a").alias("rep"), F.col("size_b").alias("n")).union(links.select("b", "size_a")).groupBy("rep").agg(F.sum("n").alias("others"))
    components = connected_components(links.select("a", "b"))
    named = stored(distinct.join(others, "rep", "left").join(components, F.col("rep") == F.col("node"), "left").select(
        "v", (F.coalesce("others", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")), "components")
    found = given.join(named, "v", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (component == F.col("id")).alias("kept"))
