"""Campaign money versus election outcomes, as composable Spark DataFrame jobs.

The package loads multi-cycle federal filing data (itemised contributions,
candidate-committee links, candidate registry snapshots), attributes money to
candidates, links those candidates to House, Senate and presidential results by
natural keys (the two sources share no identifier), and reports whether the top
fundraiser of each race won.

Layout:

* ``sources``   - file readers and writers, raw-line validation, table loading.
* ``functions`` - column expressions (name splitting, lenient numbers, party codes).
* ``operators`` - generic group operators (flag group maximum, unique keys, ...).
* ``plans``     - the domain transforms, DataFrame in, DataFrame out.
* ``streaming`` - incremental jobs: streaming totals, line ingestion, merges.
* ``jobs``      - whole jobs taking ``(spark, tables_root)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
