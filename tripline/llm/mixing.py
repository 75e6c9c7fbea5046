"""Mix the sources of a corpus in chosen proportions, repeating small sources and thinning large ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.text import words
from tripline.session import bounded_broadcast, checkpointed

# Steps that the ranking of a source's documents is first cut into to find where its sample ends.
RANK_STEPS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: int) -> DataFrame:
    """How much the mix takes of each source, from (source, source_size).

    Weights go to the sources in code-point order, null last, and repeat. The mix
    takes ``total_share`` times all sizes, shared by weight, but of no source
    more than ``max_repeats`` times its size: what is above that goes to the
    others by weight. Adds ``target``, ``whole`` (copies that every document of
    the source gets) and ``rest`` (what single further copies have to add).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limits = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
    # Going from the source that fills first to the last, the level (size a unit of weight) that is left
    # over for the rest rises as long as sources fill, and no longer; so the highest one is the right one.
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    level = F.max((F.col("_total") - F.col("_full")) / F.col("_open_weight")).over(everything)
    target = F.least("_limit", level * F.col("_weight"))
    out = limits.select("*", full.alias("_full"), open_weight.alias("_open_weight"), total.alias("_total"))
    out = out.select("source", "source_size", target.alias("target"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    return out.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))


def size_weight(size: Column) -> Column:
    """How strongly a document's size speaks for a further copy: its logarithm, in whole hundredths.

    A long document earns a copy somewhat more often than a fragment. There are
    few distinct weights, whatever the number of documents.
    """
    return F.round(F.log1p(1 + size) * 100).cast("int")


def random_draw(key: Column) -> Column:
    """A number strictly between 0 and 1 from a hash of ``key``, so it is the same in each run."""
    return (F.shiftrightunsigned(F.xxhash64(key), 12) + 0.5) / float(2**52)


def pareto_rank(draw: Column, chance: Column) -> Column:
    """Rank between 0 and 1 in which documents are drawn: random odds divided by the odds of their inclusion ``chance``.

    Taking the first documents by rank, up to the size that the chances add up
    to, includes each one about as often as its chance says.
    """
    chance = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-12))
    ratio = (draw / (1 - draw)) / (chance / (1 - chance))
    return ratio / (1 + ratio)


def _with_scale(targets: DataFrame, by_weight: DataFrame) -> DataFrame:
    """Adds ``scale``: with chances min(1, scale * weight), the expected size of a source's further copies is ``rest``.

    Taking any of the heaviest documents as certain, and all others by weight,
    gives a scale that is too low unless these are the right ones; so the highest is right.
    """
    heavier = Window.partitionBy("source").orderBy(F.col("weight").desc())
    certain = F.coalesce(F.sum("_size").over(heavier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("_size") * F.col("weight")).over(heavier.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sums = by_weight.select(F.col("source").alias("_source"), certain.alias("_certain"), others.alias("_others"))
    open_rest = F.when(F.col("_others") > 0, (F.col("rest") - F.col("_certain")) / F.col("_others"))
    joined = targets.join(sums, F.col("source").eqNullSafe(F.col("_source")))
    return joined.groupBy(*targets.columns).agg(F.coalesce(F.max(open_rest), F.lit(0.0)).alias("scale"))


def mixing_plan(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """One row a source: its size and target, the copies all its documents get, and who is due one more.

    ``sized`` has source, size, weight (from ``size_weight``) and draw (from
    ``random_draw``). All documents get the source's whole copies. What is missing
    then comes from a sample, for which a document's chance is min(1, ``scale`` * weight);
    those whose Pareto rank is under ``below`` are in it.

    The sample is cut where the sum of sizes comes nearest to the target: a
    histogram of the ranks finds the step that it ends in, and only the
    documents of that step are put in order. Ties only occur between equal
    documents, which are drawn together.
    """
    by_weight = checkpointed(sized.groupBy("source", "weight").agg(F.sum("size").alias("_size")))
    targets = source_targets(by_weight.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, total_share, max_repeats)
    targets = checkpointed(_with_scale(targets, by_weight))

    here = targets.select(F.col("source").alias("_source"), "rest", "scale")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    rank = pareto_rank(F.col("draw"), F.col("scale") * F.col("weight"))
    ranked = sized.join(bounded_broadcast(here), same_source).where("rest > 0").select("source", "size", rank.alias("rank"))
    ranked = ranked.withColumn("_own_step", F.least(F.floor(F.col("rank") * RANK_STEPS), F.lit(RANK_STEPS - 1)).cast("int"))
    steps = checkpointed(ranked.groupBy("source", F.col("_own_step").alias("_step")).agg(F.sum("size").alias("_size")))
    running = Window.partitionBy("source").orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        steps.withColumn("_sum", F.sum("_size").over(running))
        .join(bounded_broadcast(here), same_source)
        .where(F.col("_sum") >= F.col("rest"))
        .groupBy("source")
        .agg(F.min(F.struct("_step", (F.col("_sum") - F.col("_size")).alias("_before"), "rest")).alias("_last"))
        .select(F.col("source").alias("_source"), "_last.*")
    )
    earlier = Window.partitionBy("source").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    first_out = (
        ranked.join(bounded_broadcast(last), same_source & (F.col("_own_step") == F.col("_step")))
        .withColumn("_before", F.col("_before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .groupBy("source", "_step")
        .agg(F.min(F.when(F.col("_before") + F.col("size") / 2 > F.col("rest"), F.col("rank"))).alias("_rank"))
        .select(F.col("source").alias("_source"), F.coalesce("_rank", (F.col("_step") + 1) / RANK_STEPS).alias("below"))
    )
    plan = targets.join(first_out, same_source, "left")
    return checkpointed(plan.select("source", "source_size", "target", "whole", "scale", F.coalesce("below", F.lit(0.0)).alias("below")))


def with_copies(docs: DataFrame, plan: DataFrame, source: str, weight: Column, draw: Column) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes each document."""
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", "whole", "scale", "below")
    out = docs.drop("source_size", "target", "copies").withColumn("_weight", weight).withColumn("_draw", draw)
    out = out.join(bounded_broadcast(plan), out[source].eqNullSafe(F.col("_source")))
    due = pareto_rank(F.col("_draw"), F.col("scale") * F.col("_weight")) < F.col("below")
    return out.withColumn("copies", F.col("whole") + F.when(due, 1).otherwise(0)).drop("_source", "_weight", "_draw", "whole", "scale", "below")
