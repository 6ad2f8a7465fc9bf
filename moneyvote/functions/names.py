"""Name splitting for the three name layouts found in the sources.

* Registry names, ``LAST, FIRST M[, SUFFIX]``: split at commas, nothing trimmed.
* House and Senate ballot names, ``First M. Last``: first and last space-separated piece.
* Presidential ballot names, ``Last, First M.``: first piece without commas is the
  surname, the last piece the first name (often a middle initial).

All of them are column transforms over whole tables; none needs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyvote.functions.util import as_column


def registry_name_parts(col: Column | str) -> tuple[Column, Column, Column]:
    """(first_name, last_name, full_name) of a ``LAST, FIRST`` registry name.

    ``'DIAZ, ED, JR'`` gives ``' ED'``, ``'DIAZ'`` and ``' ED DIAZ'``; without a
    comma the first and full names are NULL. ``F.get`` returns NULL for a missing
    element whatever the ANSI setting, and ``concat`` (not ``concat_ws``) keeps
    the full name NULL when the first name is.
    """
    parts = F.split(as_column(col), ",")
    first = F.get(parts, 1)
    last = F.get(parts, 0)
    return first, last, F.concat(first, F.lit(" "), last)


def split_registry_name(df: DataFrame, col: str = "cand_name") -> DataFrame:
    """Add ``first_name``, ``last_name`` and ``full_name`` from a registry name column."""
    first, last, full = registry_name_parts(col)
    return df.withColumns({"first_name": first, "last_name": last, "full_name": full})


def ballot_name_parts(col: Column | str) -> tuple[Column, Column]:
    """(first, last) pieces of a name split at every single space.

    Either piece may be empty (a doubled or trailing space); without a space both
    are the whole name. ``'Ed Diaz Jr.'`` gives ``'Ed'`` and ``'Jr.'``.
    """
    c = as_column(col)
    return F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)


def split_ballot_name(df: DataFrame, col: str = "candidate") -> DataFrame:
    """Add ``cand_first_name`` and ``cand_last_name`` for ``First M. Last`` ballot names."""
    first, last = ballot_name_parts(col)
    return df.withColumns({"cand_first_name": first, "cand_last_name": last})


def split_inverted_name(df: DataFrame, col: str = "candidate") -> DataFrame:
    """Add name parts for ``Last, First M.`` ballot names.

    The surname is the first space-separated piece with every comma removed; the
    first name is the last piece.
    """
    head, tail = ballot_name_parts(col)
    return df.withColumns({
        "cand_first_name": tail,
        "cand_last_name": F.regexp_replace(head, ",", ""),
    })
