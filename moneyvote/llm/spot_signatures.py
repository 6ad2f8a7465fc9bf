"""Fingerprints of documents from spot signatures.

A spot signature is a chain of content words that follows a run of very common words,
the anchor. Anchors are dense in running text and rare in navigation, lists and
addresses, so texts with equal content agree on them whatever surrounds it. A
fingerprint is the set of a text's signature hashes in ascending order.

Likeness is the Jaccard index of two fingerprints. Sets whose sizes differ too much
can't be alike, so similar fingerprints are looked for among neighbouring partitions
of set sizes only.

A text without any anchor has one signature, the text itself; null and empty texts have
none and are alike. Equal texts have equal fingerprints. Long texts are read whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The most common words of English, German, French and Spanish prose.
ANCHORS = ("the", "a", "an", "of", "and", "to", "in", "is", "was", "that", "for", "it",
           "der", "die", "das", "und", "von", "den", "ist", "ein", "zu",
           "le", "les", "et", "des", "une", "du", "est",
           "el", "los", "las", "una", "que", "y", "en", "la", "de", "un")
CHAIN = 2
RANGES_PER_PARTITION = 4


def with_signatures(df: DataFrame, text: str, name: str, anchors: tuple[str, ...] = ANCHORS,
                    chain: int = CHAIN) -> DataFrame:
    """Add the array ``name``: the ascending distinct signature hashes of column ``text`` (not null)."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    # "of the river" becomes "of_the_river": an anchor sticks to the word it precedes.
    glued = F.split(F.regexp_replace(plain, rf"(?<![^ ])({'|'.join(anchors)}) ", "$1_"), " ")

    def spot(word: Column, at: Column) -> Column:
        follow = (F.substring_index(F.get("words", at + k), "_", -1) for k in range(1, chain))
        return F.when(F.contains(word, F.lit("_")) & (at + chain <= F.size("words")), F.hash(word, *follow))

    spots = F.array_sort(F.array_distinct(F.array_compact(F.transform("words", spot))))
    alone = F.when(F.col(text) == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(text)))
    # Separate steps: each is used more than once and must be computed once.
    return df.withColumn("words", glued).withColumn(name, spots).drop("words").withColumn(
        name, F.when(F.size(name) > 0, F.col(name)).otherwise(alone))


def fingerprint(spots: str) -> Column:
    """A signature set as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(spots, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Jaccard index of two signature sets; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def similar_fingerprints(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different fingerprints at or above ``least``, each by its least key.

    ``prints`` has ``key`` and ``spots``. Equal sets are joined into one first. Two sets
    can only be alike if their sizes lie in the same or the next partition, and if they
    share one of the first few hashes of each: the more alike, the fewer must be tried.
    """
    sets = prints.where(F.size("spots") > 0).groupBy("spots").agg(F.min("key").alias("key"))
    size = F.size("spots")
    part = F.floor(F.log(size.cast("double")) / -math.log(least) + 1e-9)
    tried = F.slice("spots", 1, size - F.ceil(size * F.lit(least) - 1e-9).cast("int") + 1)
    keyed = sets.select("key", "spots", part.alias("part"), F.explode(tried).alias("spot"))
    left = keyed.select(F.col("key").alias("a"), F.col("spots").alias("x"), "part", "spot")
    right = keyed.select(F.col("key").alias("b"), F.col("spots").alias("y"),
                         F.explode(F.array(F.col("part"), F.col("part") - 1)).alias("part"), "spot")
    wanted = (F.size("x") < F.size("y")) | ((F.size("x") == F.size("y")) & (F.col("a") < F.col("b")))
    return (left.join(right, ["part", "spot"]).where(wanted).select("a", "b", "x", "y").dropDuplicates(["a", "b"])
            .withColumn("likeness", likeness("x", "y")).where(F.col("likeness") >= least)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness"))


def with_next_text(docs: DataFrame, spots: str = "spots") -> DataFrame:
    """doc_id, text and its signatures with those of the next document, by ascending ``doc_id``.

    The last document is followed by the first; a null ``doc_id`` comes before all. The
    order is cut into ranges of about equal counts, a few for each shuffle partition, and the
    first document of each range also ends the range before, so every pair of neighbours
    meets in one range and none is too large for a task.
    """
    spark = docs.sparkSession
    lowest = F.lit(-(2**63))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "place", F.coalesce("doc_id", lowest))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = RANGES_PER_PARTITION * count
    steps = [k / ranges for k in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx("place", steps)).first()[0] or []

    def below(limits: list[int]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<bigint>"), lambda x: x <= F.col("place")))

    # Percentiles are estimates: the least id of each range is a true one.
    firsts = sorted(r[0] for r in rows.groupBy(below(sorted(set(cuts)))).agg(F.min("place")).select("min(place)").collect())
    home = F.greatest(below(firsts) - 1, F.lit(0))
    starts = F.col("place").isin(firsts) if firsts else F.lit(False)
    before = F.when(starts, F.array(home, (home + len(firsts) - 1) % max(1, len(firsts)))).otherwise(F.array(home))
    dealt = rows.select("*", F.posexplode(before).alias("guest", "range")).repartition(count, "range")
    # The first document of all is the last range's guest, after everything else.
    order = Window.partitionBy("range").orderBy(
        ((F.col("guest") == 1)).cast("int"), "place", "text")
    signed = with_signatures(dealt, "text", spots)
    return (signed.withColumn("next", F.lead(F.struct("text", spots)).over(order)).where("guest = 0")
            .select("doc_id", "text", spots, F.col("next.text").alias("next_text"), F.col(f"next.{spots}").alias(f"next_{spots}")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, with their likeness.

    The edit replaces the last half of a text's code points by the beginning of the next
    document's. ``near_edited`` compares the text with its edit, ``near_next`` with the
    next document.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                           F.substring("next_text", F.lit(1), half)))
    signed = with_signatures(edited, "edited", "edited_spots")
    return signed.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint("spots").alias("fingerprint"), fingerprint("edited_spots").alias("edited_fingerprint"),
        likeness("spots", "edited_spots").alias("near_edited"), likeness("spots", "next_spots").alias("near_next"))
