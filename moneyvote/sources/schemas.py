"""Fixed layouts of the headerless bulk filing files.

The bulk files carry no header, so column order is the schema. The three
layouts below are the published field orders of the individual-contribution
(``itcontYY.txt``), candidate-committee linkage (``cclYY.txt``) and candidate
master (``cnYY.txt``) files; every field is nullable. Each bulk table also gets
``file_yr``, the two-year filing cycle taken from its file name.
"""

from __future__ import annotations

from pyspark.sql import types as T

FILE_YEAR = "file_yr"

# Individual contributions, 21 fields in file order.
CONTRIBUTION_FIELDS = [
    ("cmte_id", T.StringType()), ("amndt_ind", T.StringType()), ("rpt_tp", T.StringType()),
    ("transaction_pgi", T.StringType()), ("image_num", T.LongType()),
    ("transaction_tp", T.StringType()), ("entity_tp", T.StringType()), ("name", T.StringType()),
    ("city", T.StringType()), ("state", T.StringType()), ("zip_code", T.StringType()),
    ("employer", T.StringType()), ("occupation", T.StringType()),
    ("transaction_dt", T.StringType()), ("transaction_amt", T.IntegerType()),
    ("other_id", T.StringType()), ("tran_id", T.StringType()), ("file_num", T.IntegerType()),
    ("memo_cd", T.StringType()), ("memo_text", T.StringType()), ("sub_id", T.LongType()),
]

# Candidate-committee linkages, 7 fields in file order.
LINKAGE_FIELDS = [
    ("cand_id", T.StringType()), ("cand_election_yr", T.StringType()),
    ("fec_election_yr", T.StringType()), ("cmte_id", T.StringType()), ("cmte_tp", T.StringType()),
    ("cmte_dsgn", T.StringType()), ("linkage_id", T.StringType()),
]

# Candidate master, 15 fields in file order.
CANDIDATE_FIELDS = [
    ("cand_id", T.StringType()), ("cand_name", T.StringType()),
    ("cand_pty_affiliation", T.StringType()), ("cand_election_yr", T.StringType()),
    ("cand_office_st", T.StringType()), ("cand_office", T.StringType()),
    ("cand_office_district", T.StringType()), ("cand_ici", T.StringType()),
    ("cand_status", T.StringType()), ("cand_pcc", T.StringType()), ("cand_st1", T.StringType()),
    ("cand_st2", T.StringType()), ("cand_city", T.StringType()), ("cand_st", T.StringType()),
    ("cand_zip", T.StringType()),
]


def struct_of(fields, with_file_year: bool = False) -> T.StructType:
    """StructType of a field list, optionally followed by ``file_yr STRING``."""
    cols = [T.StructField(name, dtype, True) for name, dtype in fields]
    if with_file_year:
        cols.append(T.StructField(FILE_YEAR, T.StringType(), True))
    return T.StructType(cols)


CONTRIBUTIONS = struct_of(CONTRIBUTION_FIELDS)
LINKAGES = struct_of(LINKAGE_FIELDS)
CANDIDATES = struct_of(CANDIDATE_FIELDS)

CONTRIBUTION_COLUMNS = [n for n, _ in CONTRIBUTION_FIELDS] + [FILE_YEAR]
LINKAGE_COLUMNS = [n for n, _ in LINKAGE_FIELDS] + [FILE_YEAR]
CANDIDATE_COLUMNS = [n for n, _ in CANDIDATE_FIELDS] + [FILE_YEAR]

# Result columns the jobs rely on; the readers let any other column through.
RESULT_COLUMNS = ["year", "state_po", "district", "stage", "special", "candidate", "party",
                  "candidatevotes", "totalvotes"]
