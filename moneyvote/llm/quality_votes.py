"""Quality filter by weak supervision: rules vote or abstain, none of them decides alone.

Filters that demand every rule to hold throw away good texts that break one of them.
Here each rule votes for, against, or abstains; expectation-maximisation over all
texts estimates how reliable each rule is, and a text stays if its posterior
probability of being good is at least one half.

A text with fewer than ``MIN_WORDS`` words, or with over 30 % of its words inside
repeated eight-word runs, fails outright. Null and empty texts have no words and
therefore fail. Rows that repeat are judged alike, each row on its own; an empty
table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from moneyvote.llm.label_model import LabelModel, fit_label_model, vote_patterns
from moneyvote.llm.saved import saved
from moneyvote.llm.text_stats import STAT_NAMES, stats_of_batches

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
GOOD_SHARE = 0.9  # expected before any text is seen

# Each rule: what is measured, the value up to which it votes for the text, and the
# value from which it votes against; in between it abstains.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.005, 0.05),
    "marked_words": ("n_marked_words / greatest(n_words, 1)", 0.02, 0.2),
    "repeated_runs": ("n_repeat_words / greatest(n_words, 1)", 0.05, 0.3),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1, 0.4),
    "shouting": ("n_shouts / greatest(n_words, 1)", 0.05, 0.4),
    "capitals": ("n_upper / greatest(word_chars, 1)", 0.1, 0.35),
    # Long texts repeat words by nature: the limit falls with the length.
    "repeated_words": ("(1 - n_distinct_words / greatest(n_words, 1)) * least(1.0, sqrt(500 / greatest(n_words, 1)))", 0.5, 0.7),
    "word_length": ("abs(word_chars / greatest(n_words, 1) - 6)", 3.5, 8.0),
}


def measure(docs: DataFrame, carry: str = "doc_id") -> DataFrame:
    """Column ``carry`` of ``docs`` with the counts of its text, one row per row."""
    carried = docs.select(carry, F.col("text").cast("string"))
    schema = StructType([carried.schema[0], *(StructField(n, LongType()) for n in STAT_NAMES)])
    return carried.mapInArrow(stats_of_batches, schema)


def rule_votes() -> list[Column]:
    """One vote column per rule: 1 for, -1 against, 0 abstains."""
    return [F.when(F.col("n_words") == 0, 0).when(F.expr(value) <= good, 1)
            .when(F.expr(value) >= bad, -1).otherwise(0).alias(name)
            for name, (value, good, bad) in RULES.items()]


def _judged(stats: DataFrame, model: LabelModel) -> DataFrame:
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return stats.withColumns({"base_failed": base_failed, "quality": model.column(rule_votes())}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def _fitted(stats: DataFrame) -> LabelModel:
    return fit_label_model(*vote_patterns(stats.select(*rule_votes())), yes_share=GOOD_SHARE)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``quality`` (posterior) and ``kept`` for every row of ``docs``.

    Columns other than ``doc_id`` and ``text`` are not read.
    """
    stats = saved(measure(docs), "quality-counts")
    return _judged(stats, _fitted(stats))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Texts are judged where they are read, a second time, instead of moving them to a join.
    """
    model = _fitted(measure(docs))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return _judged(measure(rows, "row"), model).where("kept").select("row.*")
