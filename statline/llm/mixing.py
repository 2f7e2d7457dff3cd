"""Mix sources to target weights by capped water-filling.

Every source gets a share of a word budget by weight. A source whose share
would need more than ``max_epochs`` passes over its documents is clamped there,
and what is left over is shared again among the others by weight until no
source is above its cap. The fixed point of that redistribution is a single
water level, found from running sums over the sources ordered by the level at
which each reaches its cap.

A target is then met by whole passes over the source plus a fraction of one
more: the documents with the smallest seeded hash, the last of them cut so that
the words taken equal the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from statline.llm.words import word_count, word_list
from statline.session import stage_table

BUCKETS = 4096


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    ``budget`` is a multiple of all sizes. Sources of size 0 get target 0. The
    windows here run over one row per source.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    filled = (
        sources
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("room", F.sum("source_size").over(everything) * F.lit(float(budget))
                    - F.sum("cap").over(by_level) + F.col("cap"))
        .withColumn("open_weight", F.sum("weight").over(everything)
                    - F.sum("weight").over(by_level) + F.col("weight"))
        .withColumn("water", F.col("room") / F.col("open_weight"))
        .withColumn("final", F.min(F.when(F.col("level") > F.col("water"), F.struct("level", "water")))
                    .over(everything)["water"]))
    target = F.when(F.col("final").isNull(), F.col("cap")) \
        .otherwise(F.least("cap", F.greatest(F.col("final"), F.lit(0.0)) * F.col("weight")))
    return filled.select("source", "source_size", "weight", target.alias("target"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources the listed weights in turn, by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(listed, turn % len(weights)))


def _draw(seed: int, doc_id: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def plan_mixture(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's partial pass ends.

    ``sizes`` has (source, size, draw); the result has per source its target,
    the number of whole passes, the draw at which the partial pass stops and the
    words taken from each document at that draw. Running sums go over hash
    buckets first and then over the documents of the one bucket in which the
    pass ends, so that a source with most of the rows is never sorted in one task.
    """
    sized = targets.withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)) \
        .withColumn("extra", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    bucket = F.shiftrightunsigned(F.col("draw"), 52)
    order = F.col("draw").bitwiseXOR(F.lit(-1 << 63))
    running = Window.partitionBy("source").orderBy("bucket")
    ends_in = (
        sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(running) - F.col("words"))
        .join(sized.select(F.col("source").alias("s"), "extra"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") < F.col("extra")) & (F.col("before") + F.col("words") >= F.col("extra")))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), "before", "extra"))
    ends_in = stage_table(ends_in, "mixture-buckets")
    by_draw = Window.partitionBy("source").orderBy("order")
    cut = (
        sizes.withColumn("bucket", bucket)
        .join(ends_in, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .groupBy("source", order.alias("order"), "draw", "before", "extra")
        .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        .withColumn("start", F.col("before") + F.sum("words").over(by_draw) - F.col("words"))
        .where((F.col("start") < F.col("extra")) & (F.col("start") + F.col("words") >= F.col("extra")))
        .select(F.col("source").alias("s"), F.col("order").alias("stop"),
                F.floor((F.col("extra") - F.col("start")) / F.col("rows")).alias("part")))
    return sized.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Each document with its share in the mixture.

    Takes (doc_id, text, source) and returns doc_id, size, source_size, target,
    taken, whole (complete copies) and part (words of a further, cut copy). Sizes
    are in words. Null or blank texts have size 0 and are never taken; null is a
    source of its own. Rows repeated in full are drawn alike and share what is
    left of the last pass. An empty table gives an empty result.
    """
    return _shares(*_planned(docs, weights, budget, max_epochs, seed)).select(
        "doc_id", "size", "source_size", "target", "taken", "whole", "part")


def _planned(docs, weights, budget, max_epochs, seed):
    sizes = stage_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                    _draw(seed, F.col("doc_id"), F.col("text")).alias("draw")), "mixture-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage_table(water_fill(repeating_weights(totals, weights), budget, max_epochs), "mixture-targets")
    return sizes, stage_table(plan_mixture(sizes, targets), "mixture-plan")


def _shares(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    order = F.col("draw").bitwiseXOR(F.lit(-1 << 63))
    part = (F.when(F.col("stop").isNull() | (order > F.col("stop")), 0)
            .when(order < F.col("stop"), F.col("size"))
            .otherwise(F.least("part", "size")))
    plan = plan.withColumnRenamed("source", "s")
    return (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("part", part.cast("long"))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("part"))
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0))
        .withColumn("part", F.col("taken") - F.col("whole") * F.col("size")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixture itself: document rows, repeated and cut as planned.

    The columns are those of ``docs``; ``n_chars`` follows a cut text. A source's
    last document is cut to its first words, joined by single spaces.
    """
    _, plan = _planned(docs, weights, budget, max_epochs, seed)
    drawn = docs.select(F.struct(*docs.columns).alias("doc"), "source",
                        word_count(F.col("text")).alias("size"),
                        _draw(seed, F.col("doc_id"), F.col("text")).alias("draw"))
    copies = F.concat(F.array_repeat(F.lit(0).cast("long"), F.col("whole").cast("int")),
                      F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<long>")))
    out = _shares(drawn, plan).select("doc", F.explode(copies).alias("cut"))
    text = F.when(F.col("cut") == 0, F.col("doc.text")).otherwise(
        F.array_join(F.slice(word_list(F.col("doc.text")), 1, F.col("cut").cast("int")), " "))
    out = out.select("doc", text.alias("text"))
    given = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[given.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
