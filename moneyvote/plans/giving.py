"""Who gives how much, when and together with whom.

All three questions are asked of single contributions, and one committee may hold a large
share of them. So each plan first reduces them by something that spreads that committee
over all tasks (the contributor, or the day and the employer), and only then looks at
committees as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.functions.values import lenient_integer
from moneyvote.plans.finance import CANDIDATE_KEY, COMMITTEE_KEY, contribution_date, sum_money

TOP_CONTRIBUTORS = 10
BURST_GAP_DAYS = 7
MOST_BUSY = 1000  # a committee with more than one in so many of all contributions is dealt out to several tasks
# What filings say in place of an employer.
NO_EMPLOYER = ("RETIRED", "SELF", "SELF-EMPLOYED", "SELF EMPLOYED", "NOT EMPLOYED", "NONE", "N/A",
               "INFORMATION REQUESTED", "HOMEMAKER")
REGISTRY_ENTRY = ["cand_name", "cand_pty_affiliation", "cand_status", "cand_city"]


def _contributor() -> list:
    return [F.upper(F.trim("name")).alias("name"), F.substring("zip_code", 1, 5).alias("zip5")]


def largest_contributors(contributions: DataFrame, top: int = TOP_CONTRIBUTORS) -> DataFrame:
    """The contributors of each committee and cycle that at most ``top - 1`` others outgave, ties included.

    Refunds count against a contributor; who gave nothing on balance isn't listed. Each
    task keeps only its own leaders of a committee before they are compared.
    """
    given = contributions.where("name is not null").groupBy(*COMMITTEE_KEY, *_contributor()).agg(
        sum_money("transaction_amt").alias("amt")).where("amt > 0")
    place = F.rank().over(Window.partitionBy(*COMMITTEE_KEY).orderBy(F.desc("amt")))
    return given.withColumn("money_rank", place).where(F.col("money_rank") <= top).select(
        *COMMITTEE_KEY, "name", "zip5", "amt", F.col("money_rank").cast("bigint").alias("money_rank"))


def contribution_bursts(contributions: DataFrame, gap_days: int = BURST_GAP_DAYS,
                        no_employer: Sequence[str] = NO_EMPLOYER) -> DataFrame:
    """Runs of contributions from one employer's people to one committee, each within ``gap_days`` of the last.

    Only runs with two contributors or more are listed. Copied records count once. Runs
    follow from the days with contributions alone, of which even the largest employer has
    only as many as the calendar. Most contributions stand alone, so names and amounts are
    gathered only for the days of runs with more than one record.
    """
    key = ["cmte_id", "employer"]
    given = contributions.where("transaction_amt > 0 and name is not null").select(
        "sub_id", "cmte_id", F.upper(F.trim("employer")).alias("employer"), contribution_date().alias("day"),
        F.struct(*_contributor()).alias("who"), "transaction_amt").where(
        "day is not null and employer <> ''").where(~F.col("employer").isin(*no_employer))

    # Half a day more than the gap, so that a contribution on its last day still belongs to the run.
    run = F.session_window(F.col("day").cast("timestamp_ntz"), f"{24 * gap_days + 12} hours")
    runs = given.groupBy(*key, run.alias("run")).agg(F.count("*").alias("n_records")).where("n_records > 1").select(
        *key, F.to_date("run.start").alias("first_day"), F.date_sub(F.to_date("run.end"), gap_days).alias("last_day"))
    days = runs.select(*key, "first_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    # Dealt out by record, copies are removed in equal shares, even if very many give on one day.
    people = given.join(days, [*key, "day"]).repartition("sub_id").distinct().groupBy(*key, "first_day", "who").agg(
        F.max("day").alias("last_day"), F.count("*").alias("n"), sum_money("transaction_amt").alias("amt"))
    return people.groupBy(*key, "first_day").agg(
        F.max("last_day").alias("last_day"), F.count("*").alias("n_contributors"),
        F.sum("n").alias("n_contributions"), F.sum("amt").alias("amt")).where("n_contributors > 1")


def registry_periods(candidates: DataFrame) -> DataFrame:
    """Each registry entry with the cycles it was in force, from ``since`` to before ``until``.

    Differing entries of one cycle share its period. The time before a candidate's first
    entry has one without values.
    """
    entries = candidates.where("cand_id is not null").select(
        *CANDIDATE_KEY, lenient_integer("file_yr").alias("since"), F.col("file_yr").alias("registry_yr"), *REGISTRY_ENTRY).distinct()
    cycles = entries.select(*CANDIDATE_KEY, "since").distinct().withColumn(
        "until", F.lead("since").over(Window.partitionBy(*CANDIDATE_KEY).orderBy("since")))
    before = cycles.groupBy(*CANDIDATE_KEY).agg(F.min("since").alias("until"))
    return entries.join(cycles, [*CANDIDATE_KEY, "since"]).unionByName(before, allowMissingColumns=True)


def _busy_committees(contributions: DataFrame) -> DataFrame:
    """Committees and cycles with an outsized share of all contributions, and the ``parts`` to deal them out to.

    There are fewer than ``MOST_BUSY``, however many contributions there are, so every task can hold them all.
    """
    part_rows = contributions.agg(F.count("*") / MOST_BUSY).scalar()
    return F.broadcast(contributions.groupBy(*COMMITTEE_KEY).count().select(
        *COMMITTEE_KEY, F.ceil(F.col("count") / part_rows).alias("parts")).where("parts > 1"))


def registry_at_contribution(contributions: DataFrame, links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each linked contribution beside the registry entry its candidate had when it was given.

    A contribution without a date has no entry. Copies of a record name the same committee
    and cycle, so they meet where contributions meet the links and are removed there,
    before candidates are added. A busy committee is dealt out to several parts by record,
    and each part gets its links.
    """
    busy = _busy_committees(contributions)
    linked = links.select(*COMMITTEE_KEY, *CANDIDATE_KEY).distinct().join(registry_periods(candidates), CANDIDATE_KEY, "left").join(
        busy, COMMITTEE_KEY, "left").withColumn("part", F.explode(F.expr("sequence(1, coalesce(parts, 1))")))
    given = contributions.select("sub_id", *COMMITTEE_KEY, contribution_date().alias("given_on"), "transaction_amt").join(
        busy, COMMITTEE_KEY, "left").withColumn("part", F.expr("1 + pmod(xxhash64(sub_id), coalesce(parts, 1))")).drop("parts")
    cycle = F.year("given_on") + F.year("given_on") % 2
    in_force = F.expr("""if(cycle is null, since is null, (since is null or since <= cycle) and (until is null or cycle < until))""")
    # The sort that finds copies serves the join too; distinct() would also hold the rows in a hash table.
    copy = F.row_number().over(Window.partitionBy(*COMMITTEE_KEY, "part", "sub_id", "given_on", "transaction_amt").orderBy("sub_id"))
    once = given.repartition(*COMMITTEE_KEY, "part").withColumn("copy", copy).where("copy = 1").withColumn("cycle", cycle)
    return once.join(linked, [*COMMITTEE_KEY, "part"]).where(in_force).select(
        "sub_id", *CANDIDATE_KEY, "given_on", "transaction_amt", "registry_yr", *REGISTRY_ENTRY)
