"""Mix sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
the rate its source needs to reach its share. The number is found by inverting
the distribution at a hash of the document, so it is the same on every run and
no row has to know about any other. The copies are then put in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.text import stored

MOST_PER_DRAW = 16  # larger rates are drawn as the sum of several draws, which has the same distribution


def _uniform(*keys: Column) -> Column:
    """Evenly spread in [0, 1), fixed by the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _poisson_steps(mean: str) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution with mean at most MOST_PER_DRAW, up to where it reaches 1."""
    return F.expr(f"""aggregate(sequence(1, {8 * MOST_PER_DRAW}),
        named_struct('p', exp(-{mean}), 'steps', array(exp(-{mean}))),
        (a, k) -> named_struct('p', a.p * {mean} / k, 'steps', concat(a.steps, array(element_at(a.steps, -1) + a.p * {mean} / k))),
        a -> a.steps)""")


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.5,
                 source: str = "source") -> DataFrame:
    """(source, rate): how often a document of each source is to occur on average,
    so that shares follow ``weights`` and the number of documents stays about the same.
    Without weights a source's share is its number of documents to the power ``flatten``:
    large sources give way to small ones. Sources without a weight get rate 0."""
    sizes = documents.groupBy(F.col(f"`{source}`").alias("mixed_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("mixed_source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", weight))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")).first()
    return sizes.select("mixed_source", (F.col("weight") / F.col("n") * (total.n / max(total.weight, 1e-300))).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.5,
                source: str = "source", seed: int = 0) -> DataFrame:
    """The documents in random order, each as often as its source's rate asks for.

    Columns stay; ``copy`` (1, 2, ...) is added, or replaced if there is one.
    Documents without a source are a source of their own. Equal rows are
    repeated equally often. An empty table gives an empty table."""
    columns = [c for c in documents.columns if c.lower() != "copy"]
    rates = (source_rates(documents, weights, flatten, source).filter("rate > 0")
             .withColumn("draws", F.ceil(F.col("rate") / MOST_PER_DRAW))
             .withColumn("steps", _poisson_steps("(rate / draws)")).select("mixed_source", "draws", "steps"))
    key = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), key.alias("key"),
                            F.col(f"`{source}`").alias("own_source"))
    rows = rows.join(rates, F.col("own_source").eqNullSafe(F.col("mixed_source")))
    draws = rows.select("row", "key", "steps", F.explode(F.sequence(F.lit(1), F.col("draws").cast("int"))).alias("draw"))
    times = draws.withColumn("u", _uniform(F.col("key"), F.col("draw"), F.lit(seed))).withColumn(
        "times", F.expr("size(filter(steps, s -> s <= u))")).filter("times > 0")
    copies = times.select("row", "key", "draw", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("nth"))
    copies = copies.withColumn("place", F.xxhash64("key", "draw", "nth", F.lit(seed + 1)))
    number = F.col("nth") + (F.col("draw") - 1) * F.lit(8 * MOST_PER_DRAW + 1)
    return (copies.repartition(F.col("place")).sortWithinPartitions(F.xxhash64("place"))
            .select(*[F.col("row")[c].alias(c) for c in columns], number.cast("int").alias("copy")))
