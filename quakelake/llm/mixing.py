"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words.  Every document of a source has the same
expected number of copies, the source's target over its size.  The running sum
of these expectations, started at one random offset, hands out a copy for every
whole number it passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.llm.staging import shuffle_partitions, staged

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3


def _never_null(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and \\t to \\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size; one row each).

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them.  A target stops at ``most_copies`` times its
    source's size and the rest is shared again, so every target is the smaller
    of its cap and weight times a common level.  That level is found by going
    through the sources in the order in which they reach their caps.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_copies))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = capped.withColumn("level", left / open_weight)
    # The first source in this order that stays within its cap has the common level.
    place = F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    within = F.when(F.col("level") * F.col("weight") <= F.col("cap"), place)
    reached = F.min_by("level", within).over(everything)
    target = F.least(F.col("cap"), F.col("weight") * F.coalesce(reached, F.lit(float("inf"))))
    return level.select("source", "source_size", target.alias("target"))


def with_copies(
    documents: DataFrame, size: Column, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """Adds to ``documents`` (doc_id, source and any other columns) how the mix
    takes each row: mix_size, mix_source_size, mix_target (its source's) and
    mix_copies, from 0 to ``most_copies``.

    Documents are passed roughly by ``size``, so that long and short ones are
    taken at the same rate and the size taken comes near the target.  The same
    rows and seed give the same mix.  A null source is a source of its own;
    sources of size 0 are left out of the mix.  Equal rows each get their own
    copies.  ``documents`` is read twice.  Its columns must not begin with mix_.
    """
    slots = max(64, 2 * shuffle_partitions(documents))
    rows = documents.withColumn("mix_size", size).withColumns(
        {
            "mix_key": _never_null(F.col("source")),
            # Sizes within an eighth of a doubling share a class.
            "mix_class": F.floor(8 * F.log2(F.col("mix_size") + 1)).cast("int"),
            "mix_slot": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slots)).cast("int"),
        }
    )
    group = ["mix_key", "mix_class", "mix_slot"]
    sizes = rows.groupBy("source", *group).agg(F.count(F.lit(1)).alias("rows"), F.sum("mix_size").alias("size"))
    sizes = staged(sizes, "mix-sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    rates = sources.select(
        _never_null(F.col("source")).alias("mix_key"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("mix_rate"),
        (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)).alias("mix_offset"),
    )
    earlier = Window.partitionBy("mix_key").orderBy("mix_class", "mix_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*group, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("mix_before"))
    inside = F.row_number().over(Window.partitionBy(*group).orderBy("mix_size", "doc_id"))
    numbered = rows.withColumn("mix_place", inside).join(before.join(rates, "mix_key"), group)

    def passed(place: Column) -> Column:
        return F.floor(F.col("mix_offset") + place * F.col("mix_rate"))

    place = F.col("mix_before") + F.col("mix_place")
    copies = F.least(passed(place) - passed(place - 1), F.lit(most_copies)).cast("int")
    added = ["mix_size", "mix_source_size", "mix_target", "mix_copies"]
    return numbered.withColumn("mix_copies", copies).select(*documents.columns, *added)


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as ``with_copies``
    takes it by its number of words.  Options are those of ``with_copies``."""
    taken = with_copies(documents, word_count(F.col("text")), **options)
    return taken.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))).select(*documents.columns)
