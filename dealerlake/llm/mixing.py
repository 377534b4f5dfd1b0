"""Mixing of sources to target weights by hash thresholds.

Each document has a fixed pseudo-random position on a line, and a mix takes
the documents of a source up to some position on it.  Histograms of words by
source and position find that threshold: a coarse one first, then one for the
bucket that holds the boundary, and so on.  Nothing is sorted, and a smaller
budget takes a subset of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.storage import stored

# A position has LEVELS digits of DIGIT_BITS bits; each histogram decides one digit.
LEVELS, DIGIT_BITS = 4, 15


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_repeats: int) -> DataFrame:
    """(source, source_size, target) from a table with ``source`` and ``size``.

    ``share`` of all words is dealt out to the sources by weight; the weights
    go to the sources by name, nulls last, over and over.  No target exceeds ``max_repeats``
    times its source; what is above goes to the other sources by weight.  So
    each target is ``least(max_repeats * size, level * weight)`` for one level.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
    # Sources reach their cap in the order of size by weight.  The level that is left for a source and all after it grows
    # as long as the sources before it are capped and falls afterwards, so the greatest one is the common level.
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    from_here = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped_before = F.sum("source_size").over(by_cap) - F.col("source_size")
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - capped_before * max_repeats) / F.sum("weight").over(from_here)
    target = F.least(F.col("source_size") * F.lit(float(max_repeats)), F.max("level").over(everything) * F.col("weight"))
    return sources.withColumn("level", level).select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to ``targets``: ``full`` copies of everything, ``cut`` position up to which one more copy is taken, and ``with_edge``, whether the cut itself belongs to it."""
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.withColumn("full", full).withColumn("left", F.col("target") - F.col("full") * F.col("source_size")).withColumn("cut", F.lit(0).cast("long"))
    kept = targets.columns + ["full", "left", "cut"]
    for level in range(LEVELS):
        below = (LEVELS - 1 - level) * DIGIT_BITS
        prefix = F.shiftright("position", below + DIGIT_BITS)
        rows = sizes.select(F.col("source").alias("s"), "size", prefix.alias("prefix"), F.shiftright("position", below).alias("digits"))
        histogram = rows.groupBy("s", "prefix", "digits").agg(F.sum("size").alias("words"))
        in_source = Window.partitionBy("source").orderBy("digits")
        found = (
            cuts.join(histogram, F.col("source").eqNullSafe(F.col("s")) & (F.col("cut") == F.col("prefix")))
            .withColumn("before", F.sum("words").over(in_source) - F.col("words"))
            .where(F.col("before") <= F.col("left"))
        )
        best = F.max_by(F.struct("before", "digits", "words"), "digits")
        cuts = found.groupBy("source").agg(*(F.first(c).alias(c) for c in kept[1:]), best.alias("best")).select(
            "source", *kept[1:-2], (F.col("left") - F.col("best.before")).alias("left"), F.col("best.digits").alias("cut"), F.col("best.words").alias("edge")
        )
    return cuts.withColumn("with_edge", F.col("left") * 2 >= F.col("edge"))


def sized(docs: DataFrame, *more) -> DataFrame:
    """(source, size, position) of each row, and further columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("source").cast("string").alias("source"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * DIGIT_BITS).alias("position"), *more,
    )


def with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds the columns of ``cuts`` and ``copies``, how often the mix takes a row."""
    one_more = (F.col("position") < F.col("cut")) | ((F.col("position") == F.col("cut")) & F.col("with_edge"))
    copies = F.when(F.col("size") > 0, F.col("full") + one_more.cast("long")).otherwise(F.least("full", F.lit(1)))
    return rows.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies.cast("long"))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """How often a mix takes each row: doc_id, size, source_size, target, copies, taken.

    ``size`` is the number of words between ASCII white space, 0 for a null or
    empty text; ``taken`` is ``copies * size``.  Each source's sum comes as near to its target as the
    boundary document allows.  Positions depend on id and text alone, so reruns agree;
    rows that repeat both share their fate.  Rows with a null source are a source of their own.
    """
    rows = stored(sized(docs, "doc_id"), "sizes")
    cuts = thresholds(rows, source_targets(rows, weights, share, max_repeats))
    return with_copies(rows, cuts).select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix`` takes it, with all its columns.

    Texts without words cost nothing and stay once, unless their source is cut below one full copy.
    """
    rows = stored(sized(docs), "sizes")
    cuts = stored(thresholds(rows, source_targets(rows, weights, share, max_repeats)), "thresholds")
    taken = with_copies(sized(docs, F.struct(*(docs[c] for c in docs.columns)).alias("doc")), cuts)
    return taken.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
