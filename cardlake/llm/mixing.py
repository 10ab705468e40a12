"""Mix sources to target weights by Poisson replication.

Each document is repeated a random number of times. The number follows a
Poisson distribution whose mean is its source's target share divided by its
actual share, found by inverting the distribution at a number hashed from the
document and a seed. Documents are thus drawn independently of each other, the
draw is the same on every run, and no source has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored, uniform

TEMPERING = 0.5
LARGEST_MEAN = 16.0


def poisson(mean: Column, *seed: Column) -> Column:
    """A Poisson number with this mean, determined by the seed columns.

    A large mean is split into equal parts of at most ``LARGEST_MEAN``, whose
    independent draws add up to a draw with the whole mean.
    """
    draws = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")
    part = mean / draws

    def draw(i: Column) -> Column:
        at = uniform(*seed, i)
        start = F.struct(F.lit(0).alias("k"), F.exp(-part).alias("p"), F.exp(-part).alias("below"))

        def step(so_far: Column, k: Column) -> Column:
            p = so_far["p"] * part / k
            return F.when(at > so_far["below"], F.struct(k.alias("k"), p.alias("p"), (so_far["below"] + p).alias("below"))).otherwise(so_far)

        return F.aggregate(F.sequence(F.lit(1), F.ceil(part + 12 * F.sqrt(part) + 12).cast("int")), start, step, lambda x: x["k"])

    return F.aggregate(F.transform(F.sequence(F.lit(1), draws), draw), F.lit(0), lambda total, k: total + k)


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None, source_col: str = "source",
                     rows: int | None = None) -> DataFrame:
    """(source, rate): how often a document of each source should appear on average.

    ``weights`` has columns source and weight; sources it leaves out, or gives no
    weight above 0, do not appear. Without it a source weighs as the square root
    of its size, which lifts small sources. ``rows`` is the size of the mix, the
    size of the input if not given.
    """
    sizes = stored(documents.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n")), "source-sizes")
    if rows is None:
        rows = sizes.agg(F.sum("n")).first()[0] or 0
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("n", F.lit(TEMPERING)))
    else:
        given = weights.select(F.col("source").alias("of"), "weight").where("weight > 0")
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("of")))
    total = weighed.agg(F.sum("weight")).first()[0] or 1.0
    return stored(weighed.select("source", (F.col("weight") / F.lit(float(total)) * F.lit(float(rows)) / F.col("n")).alias("rate")),
                  "repetition-rates")


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, source_col: str = "source", id_col: str = "doc_id",
                rows: int | None = None, seed: int = 0) -> DataFrame:
    """The mix: all columns of ``documents``, then ``copy`` (1, 2, ...), in random order.

    See ``repetition_rates`` for the weights. Rows without a source form a source
    of their own. Repeated rows are drawn alike. An input column named copy is
    replaced; an empty input gives an empty mix.
    """
    rates = repetition_rates(documents, weights, source_col, rows)
    columns = [c for c in documents.columns if c != "copy"]
    hashed = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns if c == id_col or c == "text"])
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"),
                              F.col(source_col).alias("of"), hashed.alias("draw"))
    drawn = (packed.join(rates, F.col("of").eqNullSafe(F.col("source")))
             .withColumn("copies", poisson(F.col("rate"), F.col("draw"))).where("copies > 0")
             .select("document", "draw", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    order = F.xxhash64("draw", "copy", F.lit("order"))
    return (drawn.withColumn("order", order).repartition("order").sortWithinPartitions("order")
            .select(*[F.col("document").getField(c).alias(c) for c in columns], "copy"))
