"""Readers and writers for the raw filing files, the result files and saved stages.

Bulk filing files are headerless and ``|``-delimited, one file per two-year
cycle, named ``itcontYY.txt``, ``cclYY.txt`` or ``cnYY.txt``. All cycles are read
in one scan with a fixed schema; ``file_yr`` comes from each row's own file name
through the hidden ``_metadata.file_path`` column, so any number of cycles and
files is read in parallel without one DataFrame per file.

The CSV reader runs in its default PERMISSIVE mode: a value that is not a valid
number becomes NULL and the row stays, short rows are padded with NULLs, extra
fields are ignored, empty lines are skipped, and an unclosed opening quote takes
the rest of its line as one value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneyvote.functions.values import canonical_names
from moneyvote.sources import schemas

# The cycle digits of a bulk file name; the file may sit inside a folder of part
# files named like the file, so the match is not anchored at the end.
CYCLE_IN_PATH = r"(\d\d)\.txt(/|$)"

DEFAULT_BULK_OPTIONS = {"sep": "|", "header": "false"}


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def tag_file_year(df: DataFrame, pattern: str = CYCLE_IN_PATH) -> DataFrame:
    """Add ``file_yr`` = ``'20'`` + the two cycle digits of each row's file name.

    Must be applied directly on a file scan, where ``_metadata`` is available.
    """
    digits = F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)
    return df.withColumn(schemas.FILE_YEAR, F.when(digits != "", F.concat(F.lit("20"), digits)))


def read_bulk(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType,
              options: Mapping[str, str] | None = None) -> DataFrame:
    """One scan of every given bulk file with a fixed schema, tagged with ``file_yr``."""
    opts = dict(DEFAULT_BULK_OPTIONS)
    opts.update(options or {})
    raw = spark.read.schema(schema).options(**opts).csv(_as_list(paths))
    return tag_file_year(raw).select(*schema.fieldNames(), schemas.FILE_YEAR)


def read_contributions(spark: SparkSession, paths: str | Iterable[str],
                       options: Mapping[str, str] | None = None) -> DataFrame:
    """Individual-contribution files (21 typed columns) plus ``file_yr``."""
    return read_bulk(spark, paths, schemas.CONTRIBUTIONS, options)


def read_linkages(spark: SparkSession, paths: str | Iterable[str],
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """Candidate-committee linkage files (7 columns) plus ``file_yr``."""
    return read_bulk(spark, paths, schemas.LINKAGES, options)


def read_candidates(spark: SparkSession, paths: str | Iterable[str],
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """Candidate master files (15 columns) plus ``file_yr``."""
    return read_bulk(spark, paths, schemas.CANDIDATES, options)


def read_results(spark: SparkSession, path: str | Iterable[str], office: str | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """A comma-delimited result file read by its header, every column as text.

    Column names are lower-cased, since files differ in the case of their headers.
    Unknown columns pass through; leading and trailing blanks are kept. With
    ``office`` a constant ``cand_office`` column is added.
    """
    opts = {"header": "true", "sep": ","}
    opts.update(options or {})
    df = canonical_names(spark.read.options(**opts).csv(_as_list(path)))
    return tag_office(df, office) if office else df


def tag_office(df: DataFrame, code: str, col: str = "cand_office") -> DataFrame:
    """Add a constant office code column (``H``, ``S`` or ``P``)."""
    return df.withColumn(col, F.lit(code))


def union_cycles(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of same-schema frames by column name; duplicates are kept.

    For files, prefer one multi-path scan (:func:`read_bulk`); this is for frames
    that already exist.
    """
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_checkpoint(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                     mode: str = "errorifexists") -> None:
    """Save a stage as Parquet. The write commits atomically with a ``_SUCCESS`` marker."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_checkpoint(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Resume from a saved stage.

    Give ``schema`` when the stage was partitioned by a text column such as
    ``file_yr``: partition discovery would otherwise read ``'2008'`` back as an
    integer.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_report_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report as a CSV folder with a header line.

    Fails if ``path`` exists. With ``single_file`` the folder holds one data
    file; reports are bounded by the number of funded candidates, so one writer
    task is cheap. Values are written exactly, leading blanks included.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("errorifexists")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report folder written by :func:`write_report_csv` with its typed schema."""
    return (spark.read.schema(schema).option("header", "true")
            .option("enforceSchema", "false").csv(path))
