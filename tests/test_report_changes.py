"""Reports published anew with a batch of filing lines, against reports made from scratch."""

from __future__ import annotations

from pyspark.sql import functions as F

from moneyvote.jobs.reports import take_in_batch
from moneyvote.plans.pipeline import ElectionPipeline
from moneyvote.sources.tables import Tables


def _pipe(tables, contributions):
    return ElectionPipeline(contributions, tables.committee_links, tables.candidates, tables.house_results,
                            tables.senate_results, tables.president_results)


def _standings(pipe):
    found = {}
    for r in pipe.combined().collect():
        key = (r.cand_office, r.cand_id, r.cand_election_yr)
        found[key] = (r.amt, max(r.is_max, found.get(key, (0, 0))[1]))
    return found


def _lead_changing_lines(spark, tables):
    """Lines made up for the test: large gifts to linked committees, a broken line and an empty one."""
    links = tables.committee_links.where("file_yr = '2016'").orderBy("linkage_id").limit(6).collect()
    fields = ["{}", "N", "Q1", "P", "1", "15", "IND", "DOE, PAT", "AMES", "IA", "50010", "ACME", "CLERK", "01022016",
              "{}", "", "T1", "1", "", "", "{}"]
    texts = ["|".join(fields).format(r.cmte_id, 90_000_000, 10**15 + i) for i, r in enumerate(links)]
    texts += [texts[0], "only|three|fields", ""]
    return spark.createDataFrame([(i, "itcont16.txt", i, None, t) for i, t in enumerate(texts)], tables.bulk_lines.schema)


def test_batch_without_good_lines_changes_nothing(spark, data_dir, scratch):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    for name, lines in (("bad", tables.bulk_lines.limit(3).withColumn("line", F.lit("x|y"))),
                        ("none", tables.bulk_lines.where("false"))):
        pipe = _pipe(tables, tables.contributions)
        assert take_in_batch(pipe, lines, f"{scratch}/{name}").count() == 0
