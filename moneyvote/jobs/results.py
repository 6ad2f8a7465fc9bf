"""Jobs over the election result tables. Each takes ``(spark, tables_root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyvote.functions.names import split_ballot_name, split_inverted_name
from moneyvote.plans import results
from moneyvote.sources.storage import new_run_dir
from moneyvote.sources.tables import Tables


def _write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def split_ballot_names(spark: SparkSession, root: str) -> DataFrame:
    """House and Senate ballot names split into first name and surname."""
    t = Tables(spark, root)
    parts = [split_ballot_name(df.select(F.lit(code).alias("cand_office"), "candidate"))
             for code, df in (("H", t.house_results), ("S", t.senate_results))]
    return parts[0].unionByName(parts[1])


def split_inverted_names(spark: SparkSession, root: str) -> DataFrame:
    """Presidential ballot names split into surname and first name."""
    df = split_inverted_name(Tables(spark, root).president_results.select("candidate"))
    return df.select("candidate", "cand_first_name", "cand_last_name")


def parse_vote_counts(spark: SparkSession, root: str) -> DataFrame:
    """Free-text vote counts of all three result tables as numbers."""
    t = Tables(spark, root)
    return results.result_votes_all(t.house_results, t.senate_results, t.president_results)


def race_max_votes(spark: SparkSession, root: str) -> DataFrame:
    """Highest vote count per House and Senate general-election race."""
    t = Tables(spark, root)
    h = results.race_max_votes(t.house_results, results.HOUSE)
    s = results.race_max_votes(t.senate_results, results.SENATE)
    h = h.select(F.lit("H").alias("cand_office"), "state", "district", "year", "mx_votes")
    s = s.select(F.lit("S").alias("cand_office"), "state",
                 F.lit(None).cast("string").alias("district"), "year", "mx_votes")
    return h.unionByName(s)


def house_winners(spark: SparkSession, root: str) -> DataFrame:
    """House general-election lines with the race winner flagged."""
    return results.winners(Tables(spark, root).house_results, results.HOUSE)


def senate_winners(spark: SparkSession, root: str) -> DataFrame:
    """Senate general-election lines with the race winner flagged."""
    return results.winners(Tables(spark, root).senate_results, results.SENATE)


def singleton_result_keys(spark: SparkSession, root: str) -> DataFrame:
    """House natural keys that occur once among major-party lines since 2008."""
    w = results.winners(Tables(spark, root).house_results, results.HOUSE)
    return results.singleton_result_keys(w, results.HOUSE)


def unique_house_results(spark: SparkSession, root: str) -> DataFrame:
    """Major-party House lines since 2008 whose natural key is not repeated."""
    w = results.winners(Tables(spark, root).house_results, results.HOUSE)
    return results.unique_results(w, results.HOUSE)


def unique_senate_results(spark: SparkSession, root: str) -> DataFrame:
    """Major-party Senate lines since 2008 whose natural key is not repeated."""
    w = results.winners(Tables(spark, root).senate_results, results.SENATE)
    return results.unique_results(w, results.SENATE)


def house_results_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned House results, written as a table and returned from it."""
    clean = results.clean_results(Tables(spark, root).house_results, results.HOUSE)
    return _write_table(spark, clean, "house_results_clean")


def senate_results_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned Senate results, written as a table and returned from it."""
    clean = results.clean_results(Tables(spark, root).senate_results, results.SENATE)
    return _write_table(spark, clean, "senate_results_clean")


def national_votes(spark: SparkSession, root: str) -> DataFrame:
    """National popular vote per candidate, party line and spelling since 2008."""
    return results.national_votes(Tables(spark, root).president_results)


def popular_vote_leaders(spark: SparkSession, root: str) -> DataFrame:
    """National totals with each year's leader flagged."""
    return results.popular_vote_leaders(results.national_votes(Tables(spark, root).president_results))


def yearly_presidential_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest national presidential total per year."""
    return results.yearly_presidential_max(results.national_votes(Tables(spark, root).president_results))


def president_winners(spark: SparkSession, root: str) -> DataFrame:
    """National totals with the corrected presidential winner flag."""
    return results.president_winners(Tables(spark, root).president_results)


def unique_president_results(spark: SparkSession, root: str) -> DataFrame:
    """Major-party national totals since 2008 whose natural key is not repeated."""
    w = results.president_winners(Tables(spark, root).president_results)
    return results.unique_president_results(w)


def president_results_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned presidential totals, written as a table and returned from it."""
    clean = results.clean_president_results(Tables(spark, root).president_results)
    return _write_table(spark, clean, "president_results_clean")


def dropped_result_keys(spark: SparkSession, root: str) -> DataFrame:
    """Result keys removed by the no-repeated-key rule, per office, with line counts."""
    t = Tables(spark, root)
    h = results.major_parties_since(results.winners(t.house_results, results.HOUSE))
    s = results.major_parties_since(results.winners(t.senate_results, results.SENATE))
    p = results.major_parties_since(results.president_winners(t.president_results))
    # A constant office code, so the presidential key needs no part for it.
    return (results.dropped_keys(h, "H", results.HOUSE.unique_key)
            .unionByName(results.dropped_keys(s, "S", results.SENATE.unique_key))
            .unionByName(results.dropped_keys(p, "P", ["year", "party", "cand_last_name"])))


def third_party_winners(spark: SparkSession, root: str) -> DataFrame:
    """Races won by a minor party, which the major-party reports cannot show."""
    t = Tables(spark, root)
    return results.third_party_winners(results.house_winners(t.house_results), results.senate_winners(t.senate_results),
                                       results.president_winners(t.president_results))
