"""Loading the curated tables (one Parquet dataset per table under a root folder)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moneyvote.sources import schemas

CONTRIBUTIONS = "contributions"
BULK_LINES = "bulk_lines"
CANDIDATES = "candidates"
COMMITTEE_LINKS = "committee_links"
HOUSE_RESULTS = "house_results"
SENATE_RESULTS = "senate_results"
PRESIDENT_RESULTS = "president_results"

ALL_TABLES = (CONTRIBUTIONS, BULK_LINES, CANDIDATES, COMMITTEE_LINKS,
              HOUSE_RESULTS, SENATE_RESULTS, PRESIDENT_RESULTS)


# Fixed layouts of the bulk tables. Giving the reader the schema skips reading
# Parquet footers to infer it; result tables keep whatever columns they carry,
# so their schema is read from the files.
KNOWN_SCHEMAS = {
    CONTRIBUTIONS: schemas.struct_of(schemas.CONTRIBUTION_FIELDS, with_file_year=True),
    CANDIDATES: schemas.struct_of(schemas.CANDIDATE_FIELDS, with_file_year=True),
    COMMITTEE_LINKS: schemas.struct_of(schemas.LINKAGE_FIELDS, with_file_year=True),
    BULK_LINES: T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()), T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    schema = KNOWN_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The tables of one dataset root, read lazily on first access.

    Each table is read once per ``Tables`` object, so every branch of a job
    shares one relation (one file listing, one scan node to reuse).
    """

    spark: SparkSession
    root: str

    def load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    @cached_property
    def contributions(self) -> DataFrame:
        return self.load(CONTRIBUTIONS)

    @cached_property
    def bulk_lines(self) -> DataFrame:
        return self.load(BULK_LINES)

    @cached_property
    def candidates(self) -> DataFrame:
        return self.load(CANDIDATES)

    @cached_property
    def committee_links(self) -> DataFrame:
        return self.load(COMMITTEE_LINKS)

    @cached_property
    def house_results(self) -> DataFrame:
        return self.load(HOUSE_RESULTS)

    @cached_property
    def senate_results(self) -> DataFrame:
        return self.load(SENATE_RESULTS)

    @cached_property
    def president_results(self) -> DataFrame:
        return self.load(PRESIDENT_RESULTS)
