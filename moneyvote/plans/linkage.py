"""Tolerant record linkage of funded candidates to election results.

The exact linkage compares raw surnames, so ``O'Neil`` and ``ONEIL``,
``Smith-Jones`` and ``SMITH``, ``Ibáñex`` and ``IBANEX``, or a ballot name ending
in ``Jr.`` never match. This module matches on *normalised surname keys*
instead, inside the same race block (office, election year, state, numeric
district, party; President: year only):

1. ``normalized`` - upper case, accents folded, everything but letters removed;
2. ``hyphen_part`` - each part of a hyphenated or multi-word surname, but for
   particles such as VAN or DE, which many unrelated surnames share;
3. ``phonetic`` - the Soundex code of the normalised surname, accepted only when
   the normalised surnames differ by at most one edit per four letters of the
   shorter one, and by two at most: a short name says too little to bend.

Each side lists its keys in a small array that is exploded, and the two sides
are equi-joined on (block, key). There is no cross product: a pair is only
formed when both sides share a key. The best method per candidate wins
(normalised before hyphen part before phonetic), ties kept.

Ballot names drop generational suffixes (``Jr.``, ``Sr.``, ``II``, ...) and
quoted nicknames before their last word is taken as the surname.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.functions.values import lenient_integer

# Accented capitals folded to their base letter (Latin-1 and Latin Extended-A
# letters seen in names), in matching order.
ACCENTED = "ÀÁÂÃÄÅĀĂĄÇĆČĎÈÉÊËĒĖĘĚÌÍÎÏĪĮŁĹĽÑŃŇÒÓÔÕÖØŌŐŔŘŚŠŞŤŢÙÚÛÜŪŮŰŲÝŸŹŻŽ"
PLAIN = "AAAAAAAAACCCDEEEEEEEEIIIIIILLLNNNOOOOOOOORRSSSTTUUUUUUUUYYZZZ"

# Generational suffixes dropped from the end of a ballot name.
SUFFIXES = ("JR", "SR", "II", "III", "IV", "V")

# Words inside surnames that do not tell families apart.
PARTICLES = ("VAN", "VON", "DER", "DEN", "DE", "DEL", "DELLA", "DI", "DA", "DOS", "DU",
             "LA", "LAS", "LE", "LOS", "MC", "MAC", "SAN", "SANTA", "ST", "Y")

LETTERS_PER_EDIT = 4
MAX_EDITS = 2

METHOD_RANK = {"normalized": 1, "hyphen_part": 2, "phonetic": 3}


def fold(col: Column) -> Column:
    """Upper case with accents folded to plain letters."""
    return F.translate(F.upper(col), ACCENTED, PLAIN)


def letters_only(col: Column) -> Column:
    """Keep letters A-Z only."""
    return F.regexp_replace(col, "[^A-Z]", "")


def ballot_surname(candidate: Column) -> Column:
    """Surname of a ``First M. Last [Suffix]`` ballot name, suffix and nickname removed."""
    text = F.regexp_replace(fold(candidate), "\"[^\"]*\"", " ")
    words = F.filter(F.split(F.trim(text), r"\s+"),
                     lambda w: ~F.regexp_replace(w, r"[.,]", "").isin(list(SUFFIXES)) & (w != ""))
    return F.element_at(words, -1)


def inverted_surname(candidate: Column) -> Column:
    """Surname of a ``Last, First M.`` ballot name: the text before the first comma."""
    return F.trim(F.substring_index(fold(candidate), ",", 1))


def surname_keys(surname: Column) -> Column:
    """Array of (method, key) structs for one raw surname."""
    norm = letters_only(fold(surname))
    parts = F.transform(F.split(F.regexp_replace(fold(surname), r"[^A-Z\- ]", ""), r"[\- ]+"),
                        lambda p: F.struct(F.lit("hyphen_part").alias("method"), p.alias("key")))
    parts = F.filter(parts, lambda s: ~s["key"].isin(list(PARTICLES + SUFFIXES)))
    whole = F.array(F.struct(F.lit("normalized").alias("method"), norm.alias("key")),
                    F.struct(F.lit("phonetic").alias("method"),
                             F.when(norm != "", F.soundex(norm)).alias("key")))
    return F.filter(F.concat(whole, parts), lambda s: s["key"].isNotNull() & (s["key"] != ""))


def _exploded(df: DataFrame, surname: Column, prefix: str) -> DataFrame:
    """One row per surname key, with the normalised surname alongside."""
    keyed = df.select("*", letters_only(fold(surname)).alias(f"{prefix}_norm"),
                      F.explode(surname_keys(surname)).alias("__k"))
    return keyed.select(*[c for c in keyed.columns if c != "__k"],
                        F.col("__k.method").alias("method"), F.col("__k.key").alias("match_key"))


def fuzzy_match(candidates: DataFrame, results: DataFrame, block: list[tuple[str, str]],
                result_surname: Column) -> DataFrame:
    """Pairs of candidate and result rows sharing a block and a surname key.

    ``block`` pairs candidate columns with result columns that must be equal.
    Returns the candidate's office, ``cand_id`` and ``cand_election_yr``, the
    result's ``candidate`` and ``is_winner``, the best method and the surname
    edit distance, and ``recovered``: true when no pair of the candidate also
    matches on the raw surname (the exact linkage rule), i.e. the exact keys
    miss it. Candidates and ballot lines are bounded tables, so the per-candidate
    choice of the best method is a window over the candidate.
    """
    c = _exploded(candidates, F.col("last_name"), "c").alias("c")
    r = _exploded(results, result_surname, "r").alias("r")
    cond = [F.col(f"c.{a}") == F.col(f"r.{b}") for a, b in block]
    cond += [F.col("c.method") == F.col("r.method"), F.col("c.match_key") == F.col("r.match_key")]
    rank = F.element_at(F.create_map(*[x for k, v in METHOD_RANK.items() for x in (F.lit(k), F.lit(v))]),
                        F.col("c.method"))
    pairs = c.join(r, on=cond, how="inner").select(
        "c.cand_office", "c.cand_id", "c.cand_election_yr", "r.candidate", "r.is_winner",
        rank.alias("rank"),
        F.levenshtein(F.col("c.c_norm"), F.col("r.r_norm")).alias("distance"),
        F.least(F.length("c.c_norm"), F.length("r.r_norm")).alias("letters"),
        (F.col("c.last_name") == F.col("r.cand_last_name")).alias("exact"))
    allowed = F.least(F.lit(MAX_EDITS), F.floor(F.col("letters") / LETTERS_PER_EDIT))
    pairs = pairs.where((F.col("rank") != METHOD_RANK["phonetic"]) | (F.col("distance") <= allowed))
    who = Window.partitionBy("cand_office", "cand_id", "cand_election_yr")
    best = (pairs.withColumn("best", F.min("rank").over(who))
            .withColumn("recovered", ~F.coalesce(F.max(F.col("exact").cast("int")).over(who) == 1, F.lit(False)))
            .where(F.col("rank") == F.col("best")))
    by_method = F.create_map(*[x for k, v in METHOD_RANK.items() for x in (F.lit(v), F.lit(k))])
    return (best.groupBy("cand_office", "cand_id", "cand_election_yr", "candidate", "is_winner", "recovered")
            .agg(F.min("rank").alias("rank"), F.min("distance").alias("distance"))
            .select("cand_office", "cand_id", "cand_election_yr", "candidate",
                    F.element_at(by_method, F.col("rank")).alias("method"), "distance",
                    F.col("is_winner").cast("int").alias("is_winner"), "recovered"))


def fuzzy_linkage(funded: DataFrame, house_clean: DataFrame, senate_clean: DataFrame,
                  president_clean: DataFrame) -> DataFrame:
    """Tolerant matches of funded candidates for all three offices.

    ``recovered`` is true for candidates the exact keys do not match.
    """
    congress = [("party", "party"), ("cand_election_yr", "year"), ("cand_office_st", "state_po"),
                ("cand_office", "cand_office")]
    h_res = house_clean.withColumn("__district", lenient_integer("district"))
    h = fuzzy_match(funded.where(F.col("cand_office") == "H"), h_res,
                    congress + [("cand_district", "__district")], ballot_surname(F.col("candidate")))
    s = fuzzy_match(funded.where(F.col("cand_office") == "S"), senate_clean, congress,
                    ballot_surname(F.col("candidate")))
    p_res = president_clean.withColumn("cand_office", F.lit("P"))
    p = fuzzy_match(funded.where(F.col("cand_office") == "P"), p_res,
                    [("cand_election_yr", "year"), ("cand_office", "cand_office")],
                    inverted_surname(F.col("candidate")))
    return h.unionByName(s).unionByName(p)
