"""Which contribution records come from the same contributor.

The filings carry no contributor id, and one person appears with and without a middle
initial, with missing fields, and under a new address or employer after a change. Records
are linked by probability:

1. Records become *profiles*: cleaned name, zip code, town, employer and occupation. A
   contributor with a million equal records is one profile from here on.
2. Agreement on a value tells more the rarer the value is, and less the more people share
   the name. How often a person's own records agree on a field is estimated from pairs of
   profiles with one name by expectation-maximisation.
3. For every profile, the sets of values that would prove another record of that name to
   be the same person, even if all else differed, become keys. Profiles with a common key
   are tied to the least one, not to each other, so no pairs are listed.
4. Profiles that hang together are one contributor.

A name alone never links records. Different first names never share a key. Records with
different middle initials at one address stay apart unless other records connect them; a
record without an initial goes to the least record that has one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from moneyvote.operators.components import components
from moneyvote.plans.linkage import fold
from moneyvote.sources.storage import saved

NAME = ["surname", "first"]
VALUES = ["zip", "town", "employer", "occupation"]
PROFILE = [*NAME, "middle", *VALUES]
FIELDS = ["place", "employer", "occupation"]  # a place is known by its zip code or its town
TOGETHER = [["place"], ["employer", "occupation"]]  # what a move and a new job change

COMMON_SHARE = 1e-4  # rarer values all count as this rare, so at most 10,000 values of a field are looked up
UNSEEN = 1000  # profiles assumed beyond those seen, so that a small table doesn't make every value common
PRIOR_RATE = 0.9  # how often a person's records agree on a field, before any pair is seen, ...
PRIOR_PAIRS = 20  # ... and how many pairs that belief is worth
ROUNDS = 50
CHANGE_RATE = 0.1  # a move or a new job is never taken to be less likely
PAIRED_PROFILES = 10_000  # profiles of one name that are ordered together to pair them


def _clean(text: Column) -> Column:
    """Upper case without accents, punctuation or repeated blanks; '' if nothing is left or the value is NULL."""
    words = F.regexp_replace(F.regexp_replace(fold(text), r"[^\p{L}\p{N}\s]", ""), r"\s+", " ")
    return F.coalesce(F.trim(words), F.lit(""))


def with_profile(contributions: DataFrame) -> DataFrame:
    """sub_id and the cleaned values of every record with a name; a missing value is ''."""
    named = contributions.where(F.trim("name") != "")
    given = F.split(_clean(F.regexp_extract("name", ",(.*)", 1)), " ")
    town, state = _clean(F.col("city")), _clean(F.col("state"))
    return named.select(
        "sub_id", _clean(F.substring_index("name", ",", 1)).alias("surname"), F.get(given, 0).alias("first"),
        F.coalesce(F.substring(F.get(given, 1), 1, 1), F.lit("")).alias("middle"),
        F.substring(_clean(F.col("zip_code")), 1, 5).alias("zip"),
        F.when((town != "") & (state != ""), F.concat_ws(", ", town, state)).otherwise("").alias("town"),
        _clean(F.col("employer")).alias("employer"), _clean(F.col("occupation")).alias("occupation"))


def value_shares(profiles: DataFrame) -> DataFrame:
    """``profiles`` with the share of all profiles that have its value, ``p_<field>``, never below ``COMMON_SHARE``."""
    total = profiles.count() + UNSEEN
    counts = profiles.select(F.explode(F.array(*(
        F.struct(F.lit(v).alias("field"), F.col(v).alias("value")) for v in VALUES))).alias("x")).select("x.*").where(
        "value <> ''").groupBy("field", "value").count()
    common = saved(counts.where(F.col("count") > COMMON_SHARE * total), "common-values")
    for v in VALUES:
        share = common.where(F.col("field") == v).select(F.col("value").alias(v), (F.col("count") / total).alias(f"p_{v}"))
        # At most 1 / COMMON_SHARE rows, however large the table is.
        profiles = profiles.join(F.broadcast(share), v, "left").fillna(COMMON_SHARE, [f"p_{v}"])
    return profiles


def namesakes(profiles: DataFrame) -> DataFrame:
    """``profiles`` with ``people``: in how many places its name occurs, at most so many people bear it."""
    names = profiles.groupBy(*NAME).agg(F.count("*").alias("profiles"), F.greatest(
        F.countDistinct(F.when(F.col("zip") != "", F.col("zip"))), F.lit(1)).alias("people"))
    return profiles.join(saved(names, "names"), NAME)


def agreement_patterns(profiles: DataFrame) -> list[Row]:
    """How pairs of profiles with one name agree: counts by field (NULL if unknown) and number of namesakes.

    Each profile is paired with the next one of its name in an order that has nothing to
    do with its values, which gives as many pairs as profiles. Very common names are
    ordered in parts.
    """
    mixed = F.xxhash64(*PROFILE)
    part = F.pmod(mixed, F.ceil(F.col("profiles") / PAIRED_PROFILES).cast("long"))
    after = Window.partitionBy(*NAME, part).orderBy(mixed)
    both = profiles.where("profiles > 1").select("people", *VALUES, *(F.lead(v).over(after).alias(f"next_{v}") for v in VALUES))
    agree = {v: F.when((F.col(v) != "") & (F.col(f"next_{v}") != ""), (F.col(v) == F.col(f"next_{v}")).cast("int")) for v in VALUES}
    return both.where("next_zip is not null").groupBy(
        F.greatest(agree["zip"], agree["town"]).alias("place"), agree["employer"].alias("employer"),
        agree["occupation"].alias("occupation"), F.round(F.log2("people")).cast("int").alias("doublings")).count().collect()


def agreement_rates(patterns: Iterable[Mapping], chance: Mapping[str, float]) -> dict[str, float]:
    """How often two profiles of the same person agree on each field, by expectation-maximisation.

    ``chance`` is how often two people agree on a field. Two profiles of a name that many
    people bear are the less likely to be the same person.
    """
    patterns = list(patterns)
    rates = dict.fromkeys(FIELDS, PRIOR_RATE)
    for _ in range(ROUNDS):
        agreed, known = dict.fromkeys(FIELDS, PRIOR_RATE * PRIOR_PAIRS), dict.fromkeys(FIELDS, float(PRIOR_PAIRS))
        for p in patterns:
            odds = 1.0 / 2 ** p["doublings"]
            for f in FIELDS:
                if p[f] is not None:
                    odds *= rates[f] / chance[f] if p[f] else (1 - rates[f]) / (1 - chance[f])
            same = p["count"] * odds / (1 + odds)
            for f in FIELDS:
                if p[f] is not None:
                    known[f] += same
                    agreed[f] += same * p[f]
        rates = {f: agreed[f] / known[f] for f in FIELDS}
    return rates


class Proof(NamedTuple):
    """A set of values that may prove two records of one name to be the same person's."""

    values: tuple[str, ...]
    missing: tuple[str, ...]  # fields that may differ

    def odds(self, rates: Mapping[str, float]) -> Column:
        """Odds that another record of the name with these values, and nothing else alike, is the same person's."""
        changes = ([1 - rates[f] for f in fields if f in self.missing] for fields in TOGETHER)
        odds = F.lit(math.prod(max(CHANGE_RATE, *change) for change in changes if change)) / F.col("people")
        for v in self.values:
            odds *= F.when(F.col(v) != "", F.lit(rates["place" if v in ("zip", "town") else v]) / F.col(f"p_{v}")).otherwise(0)
        return odds


PROOFS = sorted((Proof(tuple(filter(None, chosen)), tuple(f for f, v in zip(FIELDS, chosen) if not v))
                 for chosen in product((None, "zip", "town"), (None, "employer"), (None, "occupation")) if any(chosen)),
                key=lambda proof: len(proof.values))


def _proof_keys(profiles: DataFrame, rates: Mapping[str, float]) -> DataFrame:
    """One row for each profile and least set of values that proves an identity; other values are ''."""
    enough = {proof.values: F.col(f"proof_{k}") for k, proof in enumerate(PROOFS)}
    tested = profiles.withColumns({f"proof_{k}": proof.odds(rates) >= 1 for k, proof in enumerate(PROOFS)})
    keys = []
    for proof in PROOFS:
        needed = enough[proof.values]
        for smaller, proven in enough.items():
            if set(smaller) < set(proof.values):
                needed &= ~proven
        keys.append(F.when(needed, F.struct(*((F.col(v) if v in proof.values else F.lit("")).alias(v) for v in VALUES))))
    return tested.select("id", *NAME, "middle", F.explode(F.array_compact(F.array(*keys))).alias("key")).select(
        "id", *NAME, "middle", "key.*")


def _ties(keys: DataFrame) -> DataFrame:
    """Tie (a, b) the profiles of each key: equal middle initials to their least, those without one to the least that has one."""
    key = [*NAME, *VALUES]
    hubs = saved(keys.groupBy(*key, "middle").agg(F.min("id").alias("hub"), F.count("*").alias("n")), "identity-keys")
    alike = keys.join(hubs.where("n > 1"), [*key, "middle"]).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    without = hubs.groupBy(*key).agg(F.min(F.when(F.col("middle") == "", F.col("hub"))).alias("a"),
                                     F.min(F.when(F.col("middle") != "", F.col("hub"))).alias("b"))
    return alike.unionByName(without.select("a", "b").dropna())


def contributor_identities(contributions: DataFrame) -> DataFrame:
    """sub_id and contributor_id, the least ``sub_id`` of the same contributor, of every record with a name."""
    records = saved(with_profile(contributions), "contribution-profiles")
    grouped = saved(records.groupBy(*PROFILE).agg(F.min("sub_id").alias("id")), "contributor-profiles")
    profiles = saved(namesakes(value_shares(grouped)), "weighed-profiles")

    chance = profiles.agg(F.avg("p_zip").alias("place"), F.avg("p_employer").alias("employer"),
                          F.avg("p_occupation").alias("occupation")).first().asDict()
    patterns = agreement_patterns(profiles)
    rates = agreement_rates(patterns, chance) if patterns else dict.fromkeys(FIELDS, PRIOR_RATE)

    keys = saved(_proof_keys(profiles, rates), "proof-keys")
    found = components(_ties(keys))
    # Equal records are one person's only if what they share proves it.
    known = grouped.join(keys.select("id").distinct(), "id", "left_semi").join(
        found.withColumnRenamed("node", "id"), "id", "left").select(*PROFILE, F.coalesce("component", "id").alias("contributor_id"))
    return records.join(saved(known, "contributors"), PROFILE, "left").select(
        "sub_id", F.coalesce("contributor_id", "sub_id").alias("contributor_id")).distinct()
