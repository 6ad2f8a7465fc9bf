"""Attributing contribution money to candidates.

Contributions are the only table that grows with volume, so they are summed per
committee and cycle *first*; everything after that joins small tables. The sum
runs as partial plus final aggregation, so a conduit committee holding a large
share of all rows is reduced inside each map task.

Attribution rules: a link joins the clean registry on candidate and election
year (not cycle); money joins on committee and the *link's* cycle. A committee
shared by several candidates is credited in full to each, and a link repeated
under two linkage ids counts twice, so candidate totals need not add up to the
contribution total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.functions.values import all_not_null
from moneyvote.operators import groups

COMMITTEE_KEY = ["cmte_id", "file_yr"]
CANDIDATE_KEY = ["cand_id", "cand_election_yr"]
# A race for the top-fundraiser test: raw district text, so '01' and '1' differ.
MONEY_RACE = ["cand_office_st", "cand_office_district", "cand_election_yr", "cand_office"]


def sum_money(col: str) -> Column:
    """64-bit sum; NULLs skipped, NULL when every value is NULL."""
    return F.sum(F.col(col).cast("bigint"))


def committee_totals(contributions: DataFrame) -> DataFrame:
    """Net money per receiving committee and filing cycle (every row counts)."""
    return (contributions.groupBy(*COMMITTEE_KEY)
            .agg(sum_money("transaction_amt").alias("amt")))


def merged_totals(totals: DataFrame, added: DataFrame) -> DataFrame:
    """Committee totals once the totals of further contributions are added."""
    return totals.unionByName(added).groupBy(*COMMITTEE_KEY).agg(sum_money("amt").alias("amt"))


def link_committees(current: DataFrame, links: DataFrame) -> DataFrame:
    """Attach each clean candidate row to its linked committees.

    ``cand_file_yr`` is the registry snapshot's cycle, ``link_file_yr`` the cycle
    whose money the link carries.
    """
    cands = current.select(*CANDIDATE_KEY, F.col("file_yr").alias("cand_file_yr"))
    lk = links.select(*CANDIDATE_KEY, "cmte_id", F.col("file_yr").alias("link_file_yr"),
                      "linkage_id", "cmte_dsgn")
    return (cands.join(lk, on=CANDIDATE_KEY, how="inner")
            .select(*CANDIDATE_KEY, "cand_file_yr", "cmte_id", "link_file_yr", "linkage_id",
                    "cmte_dsgn"))


def attach_committee_totals(linked: DataFrame, totals: DataFrame) -> DataFrame:
    """Give each link the committee's money of the link's cycle.

    A link whose committee has no contributions in that cycle drops out.
    """
    tot = totals.select("cmte_id", F.col("file_yr").alias("link_file_yr"), "amt")
    return (linked.join(tot, on=["cmte_id", "link_file_yr"], how="inner")
            .select(*CANDIDATE_KEY, "cand_file_yr", "cmte_id", "link_file_yr", "linkage_id", "amt"))


linked_committee_money = attach_committee_totals


def candidate_totals(linked_money: DataFrame) -> DataFrame:
    """Money per candidate and election across committees and cycles."""
    return linked_money.groupBy(*CANDIDATE_KEY).agg(sum_money("amt").alias("amt"))


def candidate_money_by_cycle(linked_money: DataFrame) -> DataFrame:
    """Money per candidate and election, by the cycle that carried it."""
    return (linked_money.groupBy(*CANDIDATE_KEY, "link_file_yr")
            .agg(sum_money("amt").alias("amt")))


def candidate_finances(current: DataFrame, totals: DataFrame) -> DataFrame:
    """Clean candidates with their money; candidates without linked money drop out."""
    return current.join(totals, on=CANDIDATE_KEY, how="inner").select(*current.columns, "amt")


def attribute_money(current: DataFrame, links: DataFrame, contributions: DataFrame) -> DataFrame:
    """Candidate totals from the clean registry, the links and the contributions."""
    money = linked_committee_money(link_committees(current, links), committee_totals(contributions))
    return candidate_totals(money)


def race_max_amount(finances: DataFrame) -> DataFrame:
    """Largest money total of each race (all four race parts non-NULL)."""
    return groups.group_max(finances, MONEY_RACE, "amt", "max_amt")


def top_fundraisers(finances: DataFrame, strategy: str = groups.WINDOW) -> DataFrame:
    """Finances plus ``is_max``: 1 for the race's largest total, ties included.

    Finances hold one row per clean registry row, so races are small groups and
    a window over the race is the cheaper plan.
    """
    return groups.flag_group_max(finances, MONEY_RACE, "amt", "is_max", strategy)


def shared_committees(links: DataFrame, totals: DataFrame) -> DataFrame:
    """Committees linked to two or more distinct candidates in one cycle, with their money."""
    shared = (links.groupBy(*COMMITTEE_KEY)
              .agg(F.count_distinct("cand_id").alias("n_candidates"),
                   F.sort_array(F.collect_set("cand_id")).alias("cand_ids"))
              .where(F.col("n_candidates") >= 2))
    return (shared.join(totals, on=COMMITTEE_KEY, how="left")
            .select(*COMMITTEE_KEY, "n_candidates", "cand_ids", "amt"))


def unlinked_money_by_cycle(totals: DataFrame, links: DataFrame) -> DataFrame:
    """Per cycle: all money, money of committees linked in that cycle, and the rest.

    Works on committee totals, so the contributions are already reduced to one
    row per committee and cycle before the link test.
    """
    linked_keys = links.select(*COMMITTEE_KEY).distinct().withColumn("__linked", F.lit(True))
    flagged = totals.join(linked_keys, on=COMMITTEE_KEY, how="left")
    is_linked = F.col("__linked").isNotNull()

    def total(cond=None):
        amt = F.col("amt") if cond is None else F.when(cond, F.col("amt"))
        return F.coalesce(F.sum(amt), F.lit(0)).cast("bigint")

    return flagged.groupBy("file_yr").agg(
        total().alias("total_amt"), total(is_linked).alias("linked_amt"),
        total(~is_linked).alias("unlinked_amt"))


def repeated_contribution_records(contributions: DataFrame) -> DataFrame:
    """Records whose ``sub_id`` occurs more than once, with the money counted twice.

    Rows of one ``sub_id`` are copies, so all columns are keys: counting alone can be
    hashed, while picking a text value of each group would sort every row.
    """
    rep = (contributions.groupBy("sub_id", "cmte_id", "file_yr", "transaction_amt")
           .agg(F.count(F.lit(1)).alias("n_rows"))
           .where(F.col("n_rows") > 1))
    extra = F.col("transaction_amt").cast("bigint") * (F.col("n_rows") - 1)
    return rep.select("sub_id", "cmte_id", "file_yr", "transaction_amt", "n_rows",
                      extra.alias("extra_amt"))


def money_by_contributor_state(contributions: DataFrame) -> DataFrame:
    """Money per committee, cycle and contributor state; a NULL state is a group of its own."""
    return contributions.groupBy(*COMMITTEE_KEY, "state").agg(F.sum(F.col("transaction_amt").cast("bigint")).alias("amt"))


def refund_share_by_committee(contributions: DataFrame) -> DataFrame:
    """Gross receipts, refunds (negative amounts) and their ratio per committee and cycle."""
    amount = F.col("transaction_amt").cast("bigint")

    def total(wanted: Column) -> Column:
        return F.coalesce(F.sum(F.when(wanted, F.abs(amount))), F.lit(0)).cast("bigint")

    sums = contributions.groupBy(*COMMITTEE_KEY).agg(total(amount > 0).alias("gross_amt"), total(amount < 0).alias("refund_amt"))
    return sums.withColumn("refund_share", F.try_divide(F.col("refund_amt").cast("double"), F.col("gross_amt").cast("double")))


def contribution_date() -> Column:
    """``transaction_dt`` as a date: MMDDYYYY or YYYY-MM-DD, NULL for anything else."""
    text = F.trim("transaction_dt")
    return F.when(text.rlike(r"^\d{8}\z"), F.try_to_date(text, "MMddyyyy")).when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def late_filed_contributions(contributions: DataFrame) -> DataFrame:
    """Contributions dated before the two years of the cycle whose file carried them.

    Rows without a real date or a four-digit cycle are not late.
    """
    date = contribution_date()
    cycle = F.when(F.col("file_yr").rlike(r"^\d{4}\z"), F.col("file_yr")).try_cast("int")
    return (contributions.where(F.year(date) < cycle - 1).groupBy(*COMMITTEE_KEY)
            .agg(F.count(F.lit(1)).alias("n_late"), F.sum(F.col("transaction_amt").cast("bigint")).alias("late_amt")))


def fundraising_timeline(linked: DataFrame, contributions: DataFrame) -> DataFrame:
    """Money per candidate, election and month, and its running total.

    Contributions are summed per committee, cycle and month before they meet the links.
    Undated money has a NULL month and no running total.
    """
    monthly = (contributions.groupBy(*COMMITTEE_KEY, F.date_format(contribution_date(), "yyyy-MM").alias("month"))
               .agg(F.coalesce(sum_money("transaction_amt"), F.lit(0)).alias("amt")))
    links = linked.select(*CANDIDATE_KEY, "cmte_id", F.col("link_file_yr").alias("file_yr"))
    months = (links.join(monthly, COMMITTEE_KEY).groupBy(*CANDIDATE_KEY, "month")
              .agg(F.sum("amt").alias("amt")))
    so_far = Window.partitionBy(*CANDIDATE_KEY).orderBy(F.asc_nulls_last("month"))
    return months.withColumn("running_amt", F.when(F.col("month").isNotNull(), F.sum("amt").over(so_far)))


def home_state_money_share(current: DataFrame, links: DataFrame, by_state: DataFrame) -> DataFrame:
    """How much of each House and Senate candidate's money comes from the state of the race.

    ``by_state`` is :func:`money_by_contributor_state`. Money without a contributor state
    is neither home nor other money.
    """
    runs = current.where(F.col("cand_office").isin("H", "S")).select(*CANDIDATE_KEY, "cand_office_st")
    credited = (runs.join(links.select(*CANDIDATE_KEY, *COMMITTEE_KEY), CANDIDATE_KEY)
                .join(by_state, COMMITTEE_KEY))
    unknown = F.col("state").isNull()
    home = ~unknown & F.col("state").eqNullSafe(F.col("cand_office_st"))

    def total(wanted: Column) -> Column:
        return F.coalesce(F.sum(F.when(wanted, F.col("amt"))), F.lit(0))

    sums = credited.groupBy(*CANDIDATE_KEY).agg(
        total(home).alias("home_amt"), total(~unknown & ~home).alias("other_amt"), total(unknown).alias("unknown_amt"))
    known = F.col("home_amt") + F.col("other_amt")
    return sums.withColumn("home_share", F.try_divide(F.col("home_amt").cast("double"), known.cast("double")))


def recounted_committee_totals(contributions: DataFrame) -> DataFrame:
    """Committee totals as filed, and without memo entries and copied records.

    Copies share a ``sub_id``, so one shuffle by record serves both sums. ``remains`` tells
    whether the committee has any record left in the recount.
    """
    records = (contributions.groupBy("sub_id", *COMMITTEE_KEY, "transaction_amt", "memo_cd")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    amount = F.col("transaction_amt").cast("bigint")
    counts = ~F.col("memo_cd").eqNullSafe(F.lit("X"))
    return records.groupBy(*COMMITTEE_KEY).agg(
        F.sum(amount * F.col("n_rows")).alias("amt_filed"), F.sum(F.when(counts, amount)).alias("amt_recount"),
        F.max(counts).alias("remains"))


def changed_top_fundraisers(filed: DataFrame, recount: DataFrame) -> DataFrame:
    """Top fundraisers of the races where two versions of :func:`top_fundraisers` disagree.

    A candidate that one version lacks has a NULL amount and the flag 0 there.
    """
    def side(top: DataFrame, name: str) -> DataFrame:
        return top.select(*MONEY_RACE, "cand_id", F.col("amt").alias(f"amt_{name}"),
                          F.col("is_max").alias(f"is_max_{name}"))

    both = side(filed, "filed").unionByName(side(recount, "recount"), allowMissingColumns=True)
    standings = both.groupBy(*MONEY_RACE, "cand_id").agg(
        F.max("amt_filed").alias("amt_filed"), F.max("amt_recount").alias("amt_recount"),
        F.coalesce(F.max("is_max_filed"), F.lit(0)).alias("is_max_filed"),
        F.coalesce(F.max("is_max_recount"), F.lit(0)).alias("is_max_recount"))
    differs = F.max(F.col("is_max_filed") != F.col("is_max_recount")).over(Window.partitionBy(*MONEY_RACE))
    return (standings.withColumn("__differs", differs)
            .where(F.col("__differs") & ((F.col("is_max_filed") == 1) | (F.col("is_max_recount") == 1)))
            .select("cand_office", "cand_office_st", "cand_office_district", "cand_election_yr", "cand_id",
                    "amt_filed", "amt_recount", "is_max_filed", "is_max_recount"))


def winner_fundraising_ranks(finances: DataFrame, winners: DataFrame) -> DataFrame:
    """Where each election winner stood among the fundraisers of the race.

    ``winners`` names winning candidates by office, id and election year. Tied candidates
    share a rank; a winner whose amounts are all NULL has none.
    """
    runners = finances.where(all_not_null(MONEY_RACE)).select(*MONEY_RACE, "cand_id", "amt").distinct()
    race = Window.partitionBy(*MONEY_RACE)
    rank = F.rank().over(race.orderBy(F.desc_nulls_last("amt"))).cast("bigint")
    standings = runners.select(
        "cand_office", "cand_office_st", "cand_office_district", "cand_election_yr", "cand_id", "amt",
        F.max("amt").over(race).alias("top_amt"), F.count(F.lit(1)).over(race).alias("n_candidates"),
        F.when(F.col("amt").isNotNull(), rank).alias("money_rank"))
    return standings.join(winners, ["cand_office", *CANDIDATE_KEY], "left_semi").select(*standings.columns)


def contributor_key(name: str = "name", zip_code: str = "zip_code") -> Column:
    """64-bit hash of a contributor: upper-cased trimmed name and 5-digit zip prefix.

    A NULL zip code is one value of its own (the hash skips it, which differs
    from the hash of any present zip code).
    """
    return F.xxhash64(F.upper(F.trim(F.col(name))), F.substring(F.col(zip_code), 1, 5))


def approx_distinct_contributors(contributions: DataFrame, method: str = "hash",
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct contributors per committee and cycle; rows without a name ignored.

    ``method="hash"`` (default) counts distinct 64-bit contributor hashes in two
    aggregation steps: first per (committee, cycle, contributor hash), which
    removes repeats inside each map task and spreads even the hottest committee
    over all reducers because the contributor is part of the shuffle key; then
    a count per committee and cycle. Hash collisions are the only error (about
    n^2 / 2^65 for n contributors), so small committees are counted exactly.

    ``method="sketch"`` uses HyperLogLog++ with relative error ``rsd``: one fixed
    buffer per group and task, which suits few large groups; with many small
    groups its buffers cost more than the hashes, and register collisions can
    put a count of a few dozen off by more than 5%.
    """
    named = contributions.where(F.col("name").isNotNull())
    if method == "sketch":
        who = F.struct(F.upper(F.trim(F.col("name"))).alias("n"),
                       F.substring(F.col("zip_code"), 1, 5).alias("z"))
        return (named.groupBy(*COMMITTEE_KEY)
                .agg(F.approx_count_distinct(who, rsd).cast("double").alias("n_contributors")))
    if method != "hash":
        raise ValueError(f"unknown method {method!r}")
    pairs = named.select(*COMMITTEE_KEY, contributor_key().alias("who")).distinct()
    return pairs.groupBy(*COMMITTEE_KEY).agg(F.count(F.lit(1)).cast("double").alias("n_contributors"))
