"""Mix sources to target weights by capped water-filling, repeating documents as needed.

Every source gets a share of the total in proportion to its weight, but at most
``epochs`` times its own size; what a clamped source can't use goes to the others by
weight, until no target exceeds its cap. A source whose target is 2.4 times its size
then takes every document twice and a seeded choice of documents, worth 0.4 of its
size, a third time.

The choice fills the wanted size in hash order: it takes documents until the next one
would exceed what is missing, leaves out all that are longer than the rest, and goes on
with the shorter ones until none fits. A last document follows if going over by it misses
the size by less. Each turn is found by narrowing: sizes are summed by hash range first,
and only the range that holds the boundary is ordered, so no task
sees a whole source. A null source is a source of its own. Null and empty texts have
size 0 and take nothing. Rows that repeat count each; reruns choose the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.llm.saved import saved

EPOCHS = 3
RANGES = 4096
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the distinct sources of ``sources`` (source) these weights in turn, by code point, null last.

    One row per source is ordered in one task: sources are few beside documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select("source", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, epochs: float = EPOCHS) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight).

    The targets sum to the total size; each is the smaller of ``epochs`` times the
    source's size and its weight times a common level. Raising the level clamps more
    sources; it is final when a round clamps no further one.
    """
    cap = F.col("source_size") * float(epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        count, used, weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if count == clamped or not weight:
            break
        level, clamped = (total - (used or 0.0)) / weight, count
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), epochs: float = EPOCHS,
                seed: int = SEED) -> DataFrame:
    """doc_id, size, source_size, target and taken (words, repeats counted) of every row of ``docs``.

    Reads doc_id, text and source. ``copies`` tells how often the document is taken.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sized = saved(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                              word_count(F.col("text").cast("string")).alias("size")).select(
        "*", draw.alias("draw"), F.shiftrightunsigned(draw, 52).alias("range")), "sized")

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    weighted = cyclic_weights(sources, weights).withColumnRenamed("source", "name")
    plan = saved(water_fill(sources.join(weighted, F.col("source").eqNullSafe(F.col("name"))).drop("name"), epochs).select(
        F.col("source").alias("name"), "source_size", "target",
        F.coalesce(F.least(F.lit(float(epochs)), F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0.0)).alias("rate")),
        "mix-plan").withColumn("extra", (F.col("rate") - F.floor("rate")) * F.col("source_size"))

    chosen = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("more", F.lit(False))
    while True:
        gaps = saved(_gaps(chosen), "mix-gaps")
        if gaps.where("least <= gap").isEmpty():
            break
        chosen = _fill(chosen, gaps)
    chosen = _go_over(chosen, gaps)
    copies = (F.floor("rate") + F.col("more").cast("int")).cast("long")
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                         copies.alias("copies"))


def _gaps(chosen: DataFrame) -> DataFrame:
    """What each source still misses, and its smallest document that is left."""
    size, more = F.col("size"), F.col("more")
    return chosen.groupBy(F.col("source").alias("name")).agg(
        (F.first("extra") - F.coalesce(F.sum(F.when(more, size)), F.lit(0))).alias("gap"),
        F.min(F.when(~more & (size > 0), size)).alias("least"))


def _fill(chosen: DataFrame, gaps: DataFrame) -> DataFrame:
    """Take documents that fit the gap of their source, in hash order until the next one would exceed it."""
    found = chosen.join(gaps.drop("least"), F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "fits", ~F.col("more") & F.col("size").between(1, F.col("gap")))
    # At most RANGES rows a source: where each hash range begins in the order of draws.
    ranges = found.where("fits").groupBy(F.col("source").alias("name"), F.col("range").alias("part")).agg(
        F.sum("size").alias("range_size"))
    placed = ranges.withColumn("end", F.sum("range_size").over(Window.partitionBy("name").orderBy("part")))
    found = found.join(placed, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")) & F.col("fits"), "left")

    inside = F.col("fits") & (F.col("end") > F.col("gap")) & (F.col("end") - F.col("range_size") < F.col("gap"))
    reached = F.col("end") - F.col("range_size") + F.sum("size").over(
        Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    edge = found.where(inside).withColumn("more", reached <= F.col("gap"))
    rest = found.where(~F.coalesce(inside, F.lit(False))).withColumn(
        "more", F.col("more") | F.col("fits") & (F.col("end") <= F.col("gap")))
    return saved(edge.unionByName(rest).select(chosen.columns), "mix-choice")


def _go_over(chosen: DataFrame, gaps: DataFrame) -> DataFrame:
    """Take one document more from each source that misses less with it than without."""
    left = chosen.where(~F.col("more") & (F.col("size") > 0)).groupBy("source", "draw", "doc_id").agg(F.sum("size").alias("size"))
    miss = F.col("size") - F.col("gap")
    last = (left.join(gaps, F.col("source").eqNullSafe(F.col("name"))).where(miss < F.col("gap"))
            .groupBy("name").agg(F.min(F.struct(miss.alias("miss"), "draw", "doc_id")).alias("last"))
            .select("name", F.col("last.doc_id").alias("last_id")))
    joined = chosen.join(last, F.col("source").eqNullSafe(F.col("name")) & (F.col("doc_id") == F.col("last_id")), "left")
    return saved(joined.withColumn("more", F.col("more") | F.col("last_id").isNotNull()).drop("name", "last_id"), "mix-choice")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), epochs: float = EPOCHS,
                    seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; all columns stay."""
    copies = mix_sources(docs, weights, epochs, seed).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = copies.select(F.col("doc_id").alias("taken_id"), F.expr("sequence(1, copies)").alias("turns"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("taken_id"))).select("row", F.explode("turns")).select("row.*")
