"""Put documents into shards of equal row counts that keep linked documents together.

Documents with equal texts are linked. Balanced label propagation moves them together:
every document starts in a shard by hash; in each round a group's members move to the
shard that holds most of them, as far as that shard's quota allows. A group too large
for one shard fills it and stays spread over others. At the end rows beyond a shard's
share, unlinked ones first, go to shards with room, so counts differ by at most one.

Null texts count as empty, and empty texts are linked like other equal texts. Repeated
rows get a place each. With fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.llm.saved import saved

SHARDS = 8
ROUNDS = 6
SLACK = 0.05  # how far a shard may exceed its share while documents still move
LARGE = 0.05  # share of a shard from which a group waits for smaller ones
TOGETHER = 1000  # rows of a group that may be placed one after the other
RANGES = 4096


def _of(shard: Column, values: list[float]) -> Column:
    """The value of each shard, as an expression: there are as many as shards."""
    return F.element_at(F.array(*map(F.lit, values)), shard + 1)


def _by_shard(df: DataFrame, shards: int, column: str = "shard") -> list[int]:
    counts = {r[0]: r[1] for r in df.groupBy(column).count().collect()}
    return [counts.get(k, 0) for k in range(shards)]


def propagate(linked: DataFrame, fixed: list[int], shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Move rows (row_key, group, order, shard) towards their group's fullest shard, under quotas.

    ``fixed`` is the number of rows of each shard that take no part.
    """
    limit = None
    for turn in range(rounds):
        held = linked.groupBy("group", "shard").count()
        load = [a + b for a, b in zip(fixed, _by_shard(linked, shards))]
        limit = limit or (1 + SLACK) * sum(load) / shards + 1
        # A full shard takes nobody in, so a group gathers elsewhere if it has rows elsewhere.
        # Ties go to a shard drawn by group, else all pairs would end up in the first shards.
        open_shard = _of(F.col("shard"), [n < limit for n in load])
        goal = saved(held.groupBy("group").agg(
            F.max_by("shard", F.struct(open_shard, "count", F.xxhash64("group", "shard"))).alias("goal"),
            F.sum("count").alias("members")), "shard-goals")
        wish = linked.join(goal, "group").withColumn("large", F.col("members") > limit * LARGE)
        flow = wish.where("goal <> shard").groupBy("shard", "goal", "large").count().collect()
        if not flow:
            break
        # Small groups go first: one that outgrows a shard must not keep them apart.
        quota = {True: [], False: []}
        for k in range(shards):
            room = limit - load[k] + sum(r["count"] for r in flow if r["shard"] == k)
            for large in (False, True):
                into = sum(r["count"] for r in flow if r["goal"] == k and r["large"] == large)
                quota[large].append(min(1.0, max(0.0, room / into)) if into else 1.0)
                room -= into
        allowed = F.when(F.col("large"), _of(F.col("goal"), quota[True])).otherwise(_of(F.col("goal"), quota[False]))
        lot = F.pmod(F.xxhash64("row_key", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        linked = saved(wish.select("row_key", "group", "order", F.when(lot < allowed, F.col("goal"))
                                   .otherwise(F.col("shard")).alias("shard")), "shard-moves")
    return linked


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    """Give every row (shard, single, order, draw) its final ``shard`` and ``slot``."""
    spread = F.shiftrightunsigned("order", 52)
    rows = saved(rows.withColumn("range", spread), "shard-rows")
    sizes = rows.groupBy("shard", "single", "range").count()
    # At most RANGES * 2 rows a shard: where each range begins within its shard.
    begins = sizes.withColumn("begin", F.sum("count").over(
        Window.partitionBy("shard").orderBy("single", "range")) - F.col("count")).drop("count")
    place = F.row_number().over(Window.partitionBy("shard", "single", "range").orderBy("order", "draw", "doc_id")) - 1
    rows = rows.withColumn("place", place).join(begins, ["shard", "single", "range"])

    held = _by_shard(rows.select("shard"), shards)
    total = sum(held)
    share = [total // shards + (k < total % shards) for k in range(shards)]
    over, room, spare, free = [], [], 0, 0
    for n, s in zip(held, share):
        over.append(spare)
        room.append(free)
        spare, free = spare + max(0, n - s), free + max(0, s - n)
    at = F.col("begin") + F.col("place")
    beyond = at - _of(F.col("shard"), share)
    number = beyond + _of(F.col("shard"), over)  # among all rows that must leave, from 0
    moved = F.lit(None).cast("struct<shard:int,slot:bigint>")
    for k in range(shards):
        if share[k] > held[k]:
            moved = F.when(number >= room[k], F.struct(
                F.lit(k).alias("shard"), (number - room[k] + held[k]).cast("long").alias("slot"))).otherwise(moved)
    stay = F.struct(F.col("shard").cast("int").alias("shard"), at.cast("long").alias("slot"))
    return rows.withColumn("to", F.when(beyond < 0, stay).otherwise(moved)).drop("shard").select("*", "to.*")


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size (UTF-8 bytes and 1), text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    Slots count from 0 without gaps in every shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = saved(docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("group"), F.xxhash64("doc_id", F.lit(1)).alias("draw")), "shard-sizes")
    start = F.pmod(F.xxhash64("draw"), F.lit(shards)).cast("int")
    groups = saved(sized.groupBy("group").count().where("count > 1"), "shard-groups")
    # Members of a group stand together, so that leaving rows leave together; large groups are spread.
    order = F.when(F.col("count") > TOGETHER, F.col("draw")).otherwise(F.xxhash64("group"))
    linked = saved(sized.join(groups, "group").select(F.col("draw").alias("row_key"), "group", order.alias("order"), start.alias("shard")), "shard-moves")
    fixed = [a - b for a, b in zip(_by_shard(sized.select(start.alias("shard")), shards), _by_shard(linked, shards))]
    moved = propagate(linked, fixed, shards).groupBy("row_key").agg(F.min("shard").alias("moved"), F.min("order").alias("order"))
    rows = sized.join(moved, sized["draw"] == moved["row_key"], "left").select(
        "doc_id", "size", "text_crc32", "draw", F.coalesce("order", "draw").alias("order"), F.coalesce("moved", start).alias("shard"),
        F.col("moved").isNull().cast("int").alias("single"))
    return _placed(rows, shards).select("doc_id", "size", "text_crc32", "shard", "slot")
