"""Column expressions for free-text values: lenient integers, party codes, case.

Every expression here is built from Spark built-ins, so it stays inside
whole-stage code generation and gives the same answer with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneyvote.functions.util import as_column

# Optional sign and digits, then an optional '.' fraction that is cut off.
_LENIENT_INTEGER = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# Party codes of the candidate registry and the labels used by result files.
DEFAULT_PARTY_LABELS = {"DEM": "DEMOCRAT", "REP": "REPUBLICAN"}
UNKNOWN_PARTY = "NA"


def lenient_integer(col: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """Text to integer the forgiving way.

    Blanks around the text are trimmed; ``'123.0'`` gives 123, ``'12.7'`` gives 12,
    ``' 567'`` gives 567. Anything else (``'NA'``, ``''``, a number out of range)
    gives NULL. A plain ``try_cast`` would turn ``'12.7'`` into NULL and a plain
    ``cast`` fails under ANSI mode, hence the extraction first.
    """
    digits = F.regexp_extract(F.trim(as_column(col)), _LENIENT_INTEGER, 1)
    return F.when(digits != "", digits).try_cast(dtype)


def decode_party(col: Column | str, labels: Mapping[str, str] | None = None,
                 default: str = UNKNOWN_PARTY) -> Column:
    """Registry party code to the label used by results.

    Codes are compared exactly (case and blanks matter); every other value,
    NULL included, becomes the text ``default``.
    """
    labels = DEFAULT_PARTY_LABELS if labels is None else labels
    c = as_column(col)
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every string column in one projection; other columns untouched.

    Spark's ``upper`` applies full Unicode rules, so ``'ß'`` becomes ``'SS'``.
    """
    return df.select([
        F.upper(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def all_not_null(cols: Iterable[Column | str]) -> Column:
    """True when every column is non-NULL.

    Column names become one SQL predicate, built in a single call rather than
    one call per column and operator.
    """
    cols = list(cols)
    if cols and all(isinstance(c, str) for c in cols):
        return F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))
    expr = F.lit(True)
    for c in cols:
        expr = expr & as_column(c).isNotNull()
    return expr


def canonical_names(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Lower-case every column name, then apply ``mapping`` (old lower-case name -> new).

    Raw files name their columns in upper case (``CAND_ID``); the jobs use
    lower-case names throughout, and result name parts carry a ``cand_`` prefix.
    """
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return lowered.withColumnsRenamed(dict(mapping)) if mapping else lowered
