"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moneyvote.llm import (mixing, near_copies, packing, quality_scorer, quality_votes, repeated_passages, sharding,
                           spot_signatures, surrogates, toxicity)
from moneyvote.operators.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, anchors string, shard string"


def _prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(["the", "of", "and", *(f"w{r.randrange(900)}" for _ in range(5))]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the test: copies, near copies, shared passages, nulls, empty and odd ones."""
    base = [_prose(k, 60 + 17 * k) for k in range(12)]
    near = base[5].split()
    near[20] = "changed"
    texts = [*base, base[3], base[3], " ".join(near), base[1] + " " + base[2][:400], base[7][200:] + "\n\n" + base[4],
             None, "", "", "  \n ", "one two", "one two", "é\tü ñ", _prose(77, 9000), "x " * 300, "### %%% " * 40]
    return [(i * 3, t, None, f"s{i % 4}" if i % 5 else None, None, 1, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (spot_signatures.fingerprint_edits(none), mixing.mix_sources(none), quality_scorer.score_quality(none),
                   toxicity.score_toxicity(none, labels), surrogates.with_surrogates(none), near_copies.near_copy_classes(none),
                   repeated_passages.drop_repeated_passages(none), sharding.balanced_shards(none),
                   quality_votes.judge_quality(none), packing.pack_documents(none), near_copies.one_of_each(none),
                   quality_votes.keep_good(none), mixing.mixed_documents(none)):
        assert result.count() == 0


def test_edited_fingerprints(docs, rows):
    got = {r.doc_id: r for r in spot_signatures.fingerprint_edits(docs).collect()}
    texts = [t or "" for _, t, *_ in rows]
    import hashlib
    for i, (key, *_) in enumerate(rows):
        text, after = texts[i], texts[(i + 1) % len(rows)]
        half = len(text) // 2
        assert got[key].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert got[key].near_next == 1.0 if text == after else got[key].near_next < 1
    assert got[9].fingerprint == got[36].fingerprint != got[12].fingerprint


def test_similar_fingerprints(spark):
    sets = {k: sorted(random.Random(k // 3).sample(range(999), 40)[k % 3:]) for k in range(30)}
    prints = spark.createDataFrame(list(sets.items()), "key long, spots array<int>")
    got = {(r.a, r.b) for r in spot_signatures.similar_fingerprints(prints).collect()}
    assert got == {(a, b) for a in sets for b in sets if a < b
                   and len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}


def test_mix_reaches_its_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    sizes = {k: len(WORDS.findall(t or "")) for k, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in got} == sizes
    assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6 for r in got)
    by_source = {r.source_size: r.target for r in got}
    assert sum(by_source.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))


def test_mix_fills_around_long_documents(spark):
    # In hash order a long text comes first that exceeds what is missing; many short ones still fit.
    sizes = [5 + 7 * k % 30 for k in range(300)] + [1500] * 4
    table = spark.createDataFrame([(k, "w " * n, "a") for k, n in enumerate(sizes)] + [(-k, "w " * 500, "b") for k in range(1, 11)],
                                  "doc_id long, text string, source string")
    got = [r for r in mixing.mix_sources(table, (3.0, 0.5)).collect() if r.doc_id >= 0]
    assert abs(sum(r.taken for r in got) - got[0].target) <= 5


def test_water_fill_shares_what_clamped_sources_leave(spark):
    plan = spark.createDataFrame([("a", 10, 8.0), ("b", 100, 1.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    assert {r.source: r.target for r in mixing.water_fill(plan).collect()} == {"a": 30.0, "b": 90.0, "c": 90.0}


def test_near_copies_match_brute_force(docs, rows):
    def grams(text):
        w = WORDS.findall(text or "")
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {k: grams(t) for k, t, *_ in rows}
    texts = {k: t or "" for k, t, *_ in rows}
    linked = {a: {b for b in sets if a != b and (texts[a] == texts[b] or sets[a] and sets[b] and
                  10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]))} for a in sets}
    got = {r.doc_id: r for r in near_copies.near_copy_classes(docs).collect()}
    assert {k: r.n_links for k, r in got.items()} == {k: len(v) for k, v in linked.items()}
    assert all(got[a].class_id == got[b].class_id <= min(a, b) for a in linked for b in linked[a])
    assert near_copies.one_of_each(docs.union(docs)).count() == len({r.class_id for r in got.values()})


def test_template_pages_are_not_verified_as_copies(spark):
    # Made-up pages: a shared template of 150 words and 80 words of their own, likeness about 0.47.
    template = " ".join(f"t{k}" for k in range(150))
    pages = [(i, template + " " + " ".join(f"p{i}x{k}" for k in range(80))) for i in range(600)]
    near = [(1000 + i, pages[i][1] + " end") for i in range(20)]
    table = spark.createDataFrame(pages + near, "doc_id long, text string")
    signed = near_copies.signatures(table, near_copies.NGRAM, near_copies.LIKENESS, near_copies.RECALL)
    buckets = signed.select(F.posexplode("bands")).groupBy("pos", "col").count()
    assert buckets.agg(F.max("count")).first()[0] > 20
    ties = {(min(r), max(r)) for r in near_copies.candidate_ties(signed, near_copies.LIKENESS).collect()}
    assert ties == {(i, 1000 + i) for i in range(20)}
    got = near_copies.near_copy_classes(table).where("n_links > 0 or class_id <> doc_id").collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(k, i, 1) for i in range(20) for k in (i, 1000 + i)}


def test_insults_are_found_after_any_sign():
    hits = toxicity.Hits([("idiot", 0), ("stup", 1)], 2)
    texts = ['"Idiot!" (stupid)\tidiots', "half-idiot 7stupid x_idiot\nStupid", "superidiot astupid", "", None]
    assert hits.count(pd.Series(texts))[:, :2].tolist() == [[2, 1], [2, 2], [0, 0], [0, 0], [0, 0]]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_repeated_passages_match_brute_force(docs, rows):
    first, words = {}, {k: WORDS.findall(t or "") for k, t, *_ in rows}
    for k, w in words.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i:i + 50]), k)
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs).collect()}
    removed = 0
    for k, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < k for j in range(i, i + 50)}
        assert got[k].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone) and got[k].n_removed == len(gone)
        removed += len(gone)
    assert removed > 300


def test_shards_are_even_and_keep_groups(spark, docs, rows):
    many = spark.createDataFrame([(i, f"text {i // 2}") for i in range(800)], "doc_id long, text string")
    for table, n in ((docs, len(rows)), (many, 800)):
        got = sharding.balanced_shards(table).collect()
        held = [sorted(r.slot for r in got if r.shard == k) for k in range(8)]
        assert sum(map(len, held)) == n and max(map(len, held)) - min(map(len, held)) <= 1
        assert all(h == list(range(len(h))) for h in held)
    groups = {}
    for r in got:
        groups.setdefault(r.doc_id // 2, set()).add(r.shard)
    assert sum(len(g) > 1 for g in groups.values()) < 40


def test_shards_keep_every_group_that_fits(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    groups = sharding.balanced_shards(docs).join(docs, "doc_id").groupBy("text").agg(F.countDistinct("shard").alias("shards"))
    assert groups.where("shards > 1").count() == 0


def test_quality_counts_and_verdicts(docs, rows):
    got = {r.doc_id: r for r in quality_votes.judge_quality(docs).collect()}
    for k, t, *_ in rows:
        w = WORDS.findall(t or "")
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        seen = {x for x in runs if runs.count(x) > 1} if len(w) < 600 else set()
        covered = {j for i, x in enumerate(runs) if x in seen for j in range(i, i + 8)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")))
        assert got[k].n_repeat_words == len(covered)
    assert not got[rows[-1][0]].kept and got[0].kept
    assert {r.doc_id for r in quality_votes.keep_good(docs).collect()} == {k for k, r in got.items() if r.kept}


def test_packing_holds_every_token_once(docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).collect()
    for k, t, *_ in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at: at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    windows = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= packing.WINDOW


def test_surrogates_keep_format_and_identity():
    # Invented personal data and credentials.
    text = ('Write to ann.lee@corp.example.com or +1 (383) 555-6083, host 42.144.35.254, card 4111-1111-1111-1111, '
            'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff". Mrs Anna Miller knows Mr Miller; ann.lee@corp.example.com')
    disguise = surrogates.Disguise("key")
    new, count = surrogates.replace_entities(text, disguise)
    assert count == 8 and len(new.split()) == len(text.split())
    for secret in ("ann.lee", "555-6083", "42.144.35.254", "4111-1111", "24be6443", "Miller", "Anna"):
        assert secret not in new
    assert len(set(re.findall(r"[\w.]+@\S+", new))) == 1 and len(set(re.findall(r"(?:Mr|Mrs \w+) (\w+)", new))) == 1
    card = [int(d) for d in re.search(r"card (\S+),", new)[1].replace("-", "")]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert len({disguise.letters(f"{i:03}", "t") for i in range(1000)}) == 1000


def test_surrogates_follow_a_person_through_the_text():
    # Invented people.
    disguise = surrogates.Disguise("key")
    text = "Mrs Anna Miller spoke. Miller said so. Anna Miller left with Miller's dog; then Anna and MILLER met Millerton."
    new, count = surrogates.replace_entities(text, disguise)
    given, surname = re.match(r"Mrs (\w+) (\w+) spoke", new).groups()
    assert count == 6 and new == text.replace("Anna", given).replace("Miller ", surname + " ").replace(
        "Miller'", surname + "'").replace("MILLER", surname.upper()) and {given, surname}.isdisjoint({"Anna", "Miller"})
    for text, names in (("Yesterday Robert Brown sang. Brown bowed.", "Robert Brown"), ("Prof. Dr. Schmidt kam, Schmidts Hut auch.", "Schmidt"),
                        ("Ursula von der Heide sprach mit Herrn Dr. Wolff.", "Ursula Heide Wolff"), ("el señor García y M. Dupont", "García Dupont")):
        new, _ = surrogates.replace_entities(text, disguise)
        assert new != text and not any(name in new for name in names.split())
    crowd = " ".join(f"{name} Miller," for name in surrogates.GIVEN_NAMES["f", "latin"])
    new, count = surrogates.replace_entities(crowd, disguise)
    assert count == len(set(new.split(","))) - 1 and "Miller" not in new
    assert surrogates.replace_entities("The San Francisco Bay and the White House", disguise)[1] == 0


def test_surrogates_of_phones_and_emails_of_any_country():
    # Invented numbers and addresses.
    disguise = surrogates.Disguise("key")
    for value in ("+33 1 23 45 67 89", "+49 30 12345678", "+14155550123", "+49 (0)30 1234-5678", "+34 612 345 678", "+33 (0)1 23 45 67 89",
                  "01 23 45 67 89", "030 12345678", "+1 (383) 555-6083", "+351 21 123 4567", "иван@почта.рф", "用户@例子.中国", "é@ñandú.es"):
        new, count = surrogates.replace_entities(f"Call {value} 97.51.17.173 now", disguise)
        found = re.fullmatch(r"Call (.+) (\d+\.\d+\.\d+\.\d+) now", new)
        assert count == 2 and found[1] != value and found[2] != "97.51.17.173"
        assert re.sub(r"\w", "x", found[1].split("@")[0]) == re.sub(r"\w", "x", value.split("@")[0])
        assert "@" in value or re.match(r"\+\d|0", value)[0] == re.match(r"\+\d|0", found[1])[0]
    assert len({disguise.letters(a + b, "t") for a in "абвгд" for b in "абвгд"}) == 25


def test_surrogates_leave_ordinary_text_alone():
    disguise = surrogates.Disguise("key")
    for text in ("12.500.000 Euro für 10 000 000 habitants", "2008-2010-2012, (2008) 2010-2012 and 1 234 567.89", "ISO 9001-2015-1234",
                 "Anna Geld gefunden. Das Geld war nass", "The Charles River is long. The River froze.", "12,500,000 of 3.000.000 in 1999-2000",
                 "Marie Antoinette"[:5] + " kam. Der Martin kam.", "In 2021 500 000 Menschen, 100-200-300 Stück"):
        assert surrogates.replace_entities(text, disguise) == (text, 0)


def test_surrogates_find_people_and_phones():
    # Invented people and numbers.
    disguise = surrogates.Disguise("key")
    samples = [("Priya Sharma and Wei Zhang met Mohammed Ali", "Priya Sharma Wei Zhang Mohammed Ali"),
               ("Tel. 5550 1234, phone: 7654321", "1234 7654321"), ("383-555-6083 or 0171 555 6083", "383-555 6083"),
               ("Herr Wolf kam. Der Wolf lief weg.", "Herr\tWolf"), ("Anna Müller und Karl Geld; Müller kam, das Geld nicht.", "Anna Müller")]
    for text, private in samples:
        new, count = surrogates.replace_entities(text, disguise)
        assert count and not any(p in new for p in (private.replace("\t", " "),) if "\t" in private)
        assert "\t" in private or not any(p in new for p in private.split())
    assert surrogates.replace_entities("Herr Wolf kam. Der Wolf lief weg.", disguise)[0].endswith("kam. Der Wolf lief weg.")


def test_surnames_and_ordinary_words_are_told_apart_by_all_texts(spark):
    # Invented people. Alone, "the Miller case" and "Anna Strand" would mislead.
    texts = ["Anna Miller came."] * 3 + ["The Miller case. Anna Miller won; Miller left."] + ["Der Strand war leer."] * 3 + ["Anna Strand entlang."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in surrogates.with_surrogates(docs, "key").orderBy("doc_id").collect()]
    assert not any("Miller" in text for text in new) and new[4:] == texts[4:]
    assert surrogates.with_surrogates(docs).first().text != texts[0]


def test_scorers_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    toxic = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in toxic) >= 0.93 * len(toxic)
    good = quality_scorer.score_quality(docs).join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in good) >= 0.95 * len(good)
