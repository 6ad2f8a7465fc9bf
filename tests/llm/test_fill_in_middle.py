"""Fill-in-the-middle texts against a plain restatement of the rule, on texts made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from moneyvote.llm.fill_in_middle import fill_in_middle, restore_texts

TEXTS = ["", None, "a", "äöü 漢字 🙂 end", "line\r\nline\n\x00\ttab", "holds <P> itself", "<S", "<M>", "<P" * 5 + "S>",
         "plain words in a row " * 40, "🙂" * 300, "x" * 2_500_000]
SCHEMA = "doc_id long, text string, n string, low string, form int"


def _expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k: 8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    return [(None if k == 7 else k, text, "clash", "clash", 1) for k, text in enumerate(TEXTS * 8)] + [(3, TEXTS[3], "", "", 1)]


def test_cuts_forms_and_round_trip(spark, rows):
    reshaped = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert reshaped.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = sorted((tuple(r) for r in reshaped.collect()), key=repr)
    assert got == sorted(((k, t, *_expected(k, t)) for k, t, *_ in rows), key=repr)
    assert {r[3] for r in got} == {"plain", "psm", "spm"}
    assert all(r.output == (r.text or "") for r in restore_texts(reshaped).collect())


def test_empty_table_and_shares(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
    many = spark.range(4000).selectExpr("id doc_id", "'some text' text")
    forms = {r.form: r["count"] for r in fill_in_middle(many).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 400) < 80 and abs(forms["spm"] - 720) < 100
    assert {r.form for r in fill_in_middle(many, reshaped_percent=100, suffix_first_percent=0).select("form").collect()} == {"psm"}
