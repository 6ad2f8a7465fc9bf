"""Cleaning the candidate registry for linkage.

The registry is a bounded reference table (one snapshot per candidate and
filing cycle; it does not grow with contribution volume), so its group tests
run as window functions: one scan, one shuffle per key. The same person
can appear under two ids in one cycle, and a candidate's rows repeat or differ
between cycles. The clean registry keeps only rows whose natural key names one
id, then the newest cycle per candidate and election. The order matters:
ambiguity is judged per cycle *before* the snapshot is chosen, so an older
snapshot takes over when the newest one was ambiguous.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneyvote.functions.names import split_registry_name
from moneyvote.functions.values import decode_party, lenient_integer
from moneyvote.operators import groups

# Ids removed before anything else. The default drops one registry id that
# shares a presidential race key with the actual nominee.
DEFAULT_BLOCKED_IDS = ("P60018835",)

# Registry natural key: compared exactly, raw party code and raw district text.
NATURAL_KEY = ["cand_pty_affiliation", "cand_election_yr", "cand_office_st", "cand_office",
               "cand_office_district", "file_yr", "last_name"]
SNAPSHOT_KEY = ["cand_id", "cand_election_yr"]
NAME_COLUMNS = ["first_name", "last_name", "full_name"]


def with_names(candidates: DataFrame) -> DataFrame:
    """Registry rows with ``first_name``, ``last_name`` and ``full_name``."""
    return split_registry_name(candidates, "cand_name")


def exclude_ids(df: DataFrame, col: str, ids: Sequence[str]) -> DataFrame:
    """Remove block-listed ids and NULL ids."""
    cond = F.col(col).isNotNull()
    if ids:
        cond = cond & ~F.col(col).isin(list(ids))
    return df.where(cond)


def keyed_candidates(candidates: DataFrame, blocked: Sequence[str] = DEFAULT_BLOCKED_IDS) -> DataFrame:
    """Named registry rows without blocked or NULL ids: the input of the ambiguity test."""
    return exclude_ids(with_names(candidates), "cand_id", blocked)


def distinct_ids_per_key(candidates: DataFrame, blocked: Sequence[str] = DEFAULT_BLOCKED_IDS) -> DataFrame:
    """Number of distinct candidate ids per natural key."""
    return groups.distinct_ids_per_key(keyed_candidates(candidates, blocked), NATURAL_KEY, "cand_id")


def ambiguous_candidate_keys(candidates: DataFrame,
                             blocked: Sequence[str] = DEFAULT_BLOCKED_IDS) -> DataFrame:
    """Natural keys shared by two or more ids, with the sorted ids."""
    return groups.ambiguous_keys(keyed_candidates(candidates, blocked), NATURAL_KEY, "cand_id",
                                 out="n_ids", ids_out="cand_ids")


def unambiguous_candidates(candidates: DataFrame, blocked: Sequence[str] = DEFAULT_BLOCKED_IDS,
                           strategy: str = groups.WINDOW) -> DataFrame:
    """Rows whose natural key identifies exactly one id, exact repeats removed."""
    keyed = keyed_candidates(candidates, blocked)
    return groups.distinct_rows(groups.keep_unambiguous(keyed, NATURAL_KEY, "cand_id", strategy))


def latest_file_year(unambiguous: DataFrame) -> DataFrame:
    """Newest filing cycle (compared as text) per candidate and election."""
    return groups.latest_version(unambiguous, SNAPSHOT_KEY, "file_yr")


def latest_candidates(unambiguous: DataFrame, strategy: str = groups.WINDOW) -> DataFrame:
    """Every row of the newest filing cycle per candidate and election; ties stay."""
    return groups.keep_latest(unambiguous, SNAPSHOT_KEY, "file_yr", strategy)


def add_match_columns(df: DataFrame) -> DataFrame:
    """Add ``cand_district`` (lenient INT of the district text) and the decoded ``party``."""
    return df.withColumns({
        "cand_district": lenient_integer("cand_office_district", T.IntegerType()),
        "party": decode_party("cand_pty_affiliation"),
    })


def current_candidates(candidates: DataFrame, blocked: Sequence[str] = DEFAULT_BLOCKED_IDS,
                       strategy: str = groups.WINDOW) -> DataFrame:
    """Clean registry: unambiguous, newest snapshot, parsed district, decoded party.

    ``strategy`` picks the plan of the group tests (see
    :mod:`moneyvote.operators.groups`); both give the same rows.
    """
    unambiguous = unambiguous_candidates(candidates, blocked, strategy)
    return add_match_columns(latest_candidates(unambiguous, strategy))


def for_office(df: DataFrame, code: str, col: str = "cand_office") -> DataFrame:
    """Restrict to one office (``H``, ``S`` or ``P``)."""
    return df.where(F.col(col) == code)
