"""Reorder texts so that a model learns to fill in a missing middle.

Every text is cut at two places, in characters, into prefix, middle and suffix. The
middle then moves to the end, behind marks that tell the parts apart: prefix first
("psm") or suffix first ("spm"). Some texts stay as they are ("plain"): a set share of
all, empty ones, and those that already hold a mark, since they couldn't be restored.

Cuts and form follow from ``doc_id`` and a seed, so a rerun or a lost executor changes
nothing. Rows with equal ids and texts get equal results, rows without an id are cut as
if it were empty, null texts count as empty. Texts are cut whole, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moneyvote.llm.words import CONTINUATION, Texts, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESHAPED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
RESULTS = ("n", "form", "prefix_chars", "middle_chars", "output")


def _draw(seed: str, which: int) -> Column:
    """One of eight numbers of 32 bits that belong to a row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * which + 1, 8), 16, 10).cast("long")


def _characters(column: pa.Array) -> pa.ListArray:
    """Every text as the list of its characters."""
    t = Texts(column)
    starts = np.flatnonzero(~CONTINUATION[t.data])
    units = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(t.data)).astype(np.int32)), pa.py_buffer(t.data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, t.offsets), pa.int32()), units)


def _parts(texts: pa.Array, low: pa.Array, high: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of every text, cut after ``low`` and ``high`` characters."""
    lists = _characters(texts)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ordinals = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, parents))
    after_low = pc.greater_equal(ordinals, pc.take(low, parents))
    after_high = pc.greater_equal(ordinals, pc.take(high, parents))
    sizes = pc.list_value_length(lists)
    out = []
    for role, size in ((pc.invert(after_low), low), (pc.and_not(after_low, after_high), pc.subtract(high, low)),
                       (after_high, pc.subtract(sizes, high))):
        offsets = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
        out.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, role)), ""))
    return out


def _reshape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts, form = part["text"].fill_null(""), part["form"]
            prefix, middle, suffix = _parts(texts, part["low"], part["high"])
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            output = pc.if_else(pc.equal(form, "plain"), texts, pc.if_else(pc.equal(form, "psm"), psm, spm))
            yield part.append_column("output", output)


def fill_in_middle(docs: DataFrame, seed: str = "1", reshaped_percent: int = RESHAPED_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """All columns of ``docs`` (doc_id, text) with the reshaped text as ``output``.

    Beside it stand the text's length ``n``, its ``form`` (plain, psm or spm) and the
    lengths ``prefix_chars`` and ``middle_chars``, null for plain texts. Columns of
    ``docs`` with these names, or named ``low`` or ``high``, give way.
    """
    docs = docs.drop(*RESULTS, "low", "high")
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (_draw(seed, 2) % 100 >= reshaped_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(mark)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [_draw(seed, k) % (F.col("n") + 1) for k in (0, 1)]
    cut = docs.withColumn("n", F.char_length(text).cast("long")).select(
        "*", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"))
    reshaped = cut.mapInArrow(_reshape, StructType([*cut.schema.fields, StructField("output", StringType())]))
    moved = F.col("form") != "plain"
    return reshaped.select(*docs.columns, "n", "form", F.when(moved, F.col("low")).alias("prefix_chars"),
                           F.when(moved, F.col("high") - F.col("low")).alias("middle_chars"), "output")


def _between(texts: pa.Array, mark: str) -> tuple[pa.Array, pa.Array]:
    """What stands before and after the first ``mark``."""
    halves = pc.split_pattern(texts, mark, max_splits=1)
    return pc.list_element(halves, 0), pc.list_element(halves, 1)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "output"):
            texts = part["output"]
            for form, first, second in (("psm", PREFIX, SUFFIX), ("spm", SUFFIX, PREFIX)):
                moved = pc.equal(part["form"], form).fill_null(False)
                rest, middle = _between(texts.filter(moved), MIDDLE)
                one, two = _between(_between(rest, first)[1], second)
                prefix, suffix = (one, two) if form == "psm" else (two, one)
                texts = pc.replace_with_mask(texts, moved, pc.binary_join_element_wise(prefix, middle, suffix, ""))
            yield part.set_column(part.schema.names.index("output"), "output", texts)


def restore_texts(reshaped: DataFrame) -> DataFrame:
    """``reshaped`` with the original text in ``output`` again, rebuilt from ``output`` and ``form`` alone."""
    return reshaped.mapInArrow(_restore, reshaped.schema)
