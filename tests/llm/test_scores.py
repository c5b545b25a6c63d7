"""Licences, mixing, languages, personal data and quality rules on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.rows import ODD_ROWS, documents, prose
from tradeloom.llm import mixing
from tradeloom.llm.common import hash_fraction
from tradeloom.llm.language import BUCKETS, LanguageModel, fit_language_model, identify_languages
from tradeloom.llm.licenses import TEMPLATES, bigrams, scan_inner_statements, scan_licenses
from tradeloom.llm.mixing import mix_sources, source_rates
from tradeloom.llm.pii import find_personal_data, fit_span_model, redact
from tradeloom.llm.pii_rules import base_spans, passes_luhn
from tradeloom.llm.quality import score_quality, text_statistics
from tradeloom.llm.queries import license_passages


def test_licenses_match_brute_force(spark):
    texts = [text for group in TEMPLATES.values() for text in group]
    rng = random.Random(1)
    rows = list(ODD_ROWS)
    for i, text in enumerate(texts * 4):
        words = text.split(" ")
        for _ in range(i // len(texts)):
            words[rng.randrange(len(words))] = "other"
        middle = len(words) // 2
        rows.append((100 + i, f"Start here\n\n# {' '.join(words[:middle])}\n# {' '.join(words[middle:])}\n\n{' '.join(words).upper()}"))
    want = Counter()
    for doc_id, text in rows:
        passages = [*(text or "").split("\n"), *(p for p in re.split(r"\n[ \t\r]*\n", text or "") if "\n" in p)] if text is not None else []
        for at, passage in enumerate(passages):
            own = set(bigrams(passage))
            scores = [2 * len(own & set(bigrams(t))) / max(1, len(own) + len(bigrams(t))) for t in texts]
            if max(scores) >= 0.8:
                want[doc_id, at, round(max(scores), 9)] += 1
    found = scan_licenses(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.passage, round(r.dice, 9)) for r in found) == want
    assert len(want) > 60


def test_licenses_inside_longer_text(spark, tmp_path):
    words = TEMPLATES["MIT"][2].split(" ")
    comment = "\n".join(f" * {' '.join(words[at : at + 9])}" for at in range(0, len(words), 9))
    rows = [
        (100, "Copyright 2021 Jane Doe. Released under the MIT License."),
        (101, "Intro\nThe code is on our site and is licensed under the Apache License, Version 2.0."),
        (102, f"/*\n * Copyright 2021 Jane Doe\n *\n{comment}\n *\n * {prose(1, 90)}\n */\nint main() {{}}"),
        (103, "Released under the MIT License."),
        (104, "The driving license was released to Jane under the old rules of 2021."),
    ]
    documents(spark, [*rows, *ODD_ROWS]).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((r.doc_id, r.passage, r.license) for r in license_passages(spark, str(tmp_path)).collect())
    assert found == [(100, -1, "MIT"), (101, -2, "Apache-2.0"), (102, -4, "MIT"), (103, 0, "MIT")]
    assert scan_inner_statements(documents(spark, rows), {}).count() == 0


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    rows = [(i, "x" * 100, "en", "large" if i % 10 else "small") for i in range(20_000)] + [(-1, None, None, None), (-2, "", "en", None)]
    docs = documents(spark, rows)
    weights = {"large": 1.0, "small": 3.0}
    rates = {r.source: r.rate for r in source_rates(docs, weights).collect()}
    assert rates.keys() == {"", "large", "small"} and rates[""] == 0
    assert np.allclose([rates["large"], rates["small"]], [0.25 / 0.9, 7.5])
    mixed = mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").agg(F.count("*").alias("count")).collect()}
    assert abs(counts["large"] - 5_000) < 350 and abs(counts["small"] - 15_000) < 600
    per_doc = mixed.where("source = 'small'").groupBy("doc_id").agg(F.count("*").alias("n")).agg(F.var_samp("n")).first()[0]
    assert 5 < per_doc < 9
    listed = lambda table: [(r.doc_id, r.copy) for r in table.select("doc_id", "copy").collect()]
    assert listed(mixed) == listed(mix_sources(docs.repartition(5), weights))
    assert mix_sources(documents(spark, [])).count() == 0 and mix_sources(documents(spark, ODD_ROWS)).columns[:2] == ["doc_id", "text"]


def test_a_tiny_source_is_repeated_in_parts(spark):
    """Every document appears as often as separate Poisson draws of the parts of its rate say."""
    rows = [(1, "x", "en", "tiny"), (2, "y", "en", "tiny"), *((10 + i, "z" * 1_000, "en", "large") for i in range(400))]
    docs = documents(spark, rows)
    assert {r.source: r.rate for r in source_rates(docs).collect()}["tiny"] == 100_000.5
    mixed = mix_sources(docs).where("source = 'tiny'")
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    parts = -(-100_000.5 // mixing.MOST_RATE)
    limits = np.cumsum([math.exp(-100_000.5 / parts + k * math.log(100_000.5 / parts) - math.lgamma(k + 1)) for k in range(mixing.MOST_COPIES)])
    chances = spark.range(int(parts)).selectExpr("explode(array(1L, 2L)) as doc_id", "'tiny' as source", "id").select(
        "doc_id", hash_fraction(F.col("doc_id"), F.col("source"), F.col("id"), seed=17).alias("chance")).toPandas()
    drawn = np.searchsorted(limits, chances.chance, side="right")
    assert counts == {doc_id: drawn[chances.doc_id == doc_id].sum() for doc_id in (1, 2)}
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()


def test_signs_are_no_letters(spark):
    found = identify_languages(documents(spark, [(1, "½ ①² 12"), (2, "ª")]), LanguageModel(("aa",), np.zeros((BUCKETS, 1), np.float32), 1.0, 0.0))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "und", 2: "aa"}


def test_many_statements_in_one_text(spark):
    rows = [(1, "note. " + "Released under the MIT License. " * 3_000)]
    found = scan_inner_statements(documents(spark, rows)).groupBy("license").count().collect()
    assert [(r.license, r["count"]) for r in found] == [("MIT", 3_000)]


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Invented syllables stand for two languages.
    rng = random.Random(2)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    rows = [(i, make(["ka", "to", "mi"]) if i % 2 else make(["sch", "ung", "er"]), "aa" if i % 2 else "bb", "s") for i in range(200)]
    docs = documents(spark, [*rows, *ODD_ROWS])
    model = fit_language_model(docs, usable=F.col("doc_id") % 4 != 0)
    found = identify_languages(docs, model).collect()
    held = [r for r in found if r.lang and r.doc_id % 4 == 0]
    assert len(found) == 200 + len(ODD_ROWS) and all(r.lang_pred == r.lang and r.accepted for r in held)
    assert {(r.lang_pred, r.score) for r in found if not (r.text or "").strip()} == {("und", 0.0)}
    empty = documents(spark, [])
    assert identify_languages(empty, fit_language_model(empty)).count() == 0
    assert {r.lang_pred for r in identify_languages(documents(spark, ODD_ROWS), fit_language_model(empty)).collect()} == {"und"}


def plain_spans(text: str) -> set[tuple[int, str, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return {(m.start(), kind, m.end()) for kind, (pattern, right) in rules.items() for m in re.finditer(pattern, text) if right(m)}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b@", ".", "-", "c.d", "@e.f", "+", "1", "25", "255.", "4929348385146306", " ", "(", "+1 (974) 555-3436", "é"]), max_size=14))
def test_fixed_patterns(parts):
    found = base_spans(text := "".join(parts))
    assert set(found) == plain_spans(text) and len(found) == len(set(found))
    assert [start for start, _, _ in found] == sorted(start for start, _, _ in found)


def test_personal_data_keeps_all_fixed_spans(spark):
    # Made-up contact data.
    rng = random.Random(3)
    phone = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"{prose(i, 8)} call +1 {phone()} or write to n{i}@example.com about 10.0.{i % 250}.7 {prose(i, 5)}") for i in range(400)]
    rows += [*ODD_ROWS, (900, f"call 1 {phone()} today")]
    docs = documents(spark, rows)
    model = fit_span_model(docs)
    found = find_personal_data(docs, model).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        if row.doc_id is not None and row.doc_id >= 100 and row.doc_id < 400:
            assert plain_spans(texts[row.doc_id]) <= {(s.start, s.kind, s.end) for s in row.spans}
    assert redact("to a@b.c now", [(3, "email", 8)]) == "to <email> now"
    assert fit_span_model(documents(spark, [])) is None and find_personal_data(documents(spark, []), None).count() == 0


def test_common_unusual_formats_are_found(spark):
    # Made-up contact data; every second document writes it in a way that the fixed patterns miss.
    rng = random.Random(4)
    number = lambda: (rng.randrange(200, 999), rng.randrange(1000, 9999))
    rows, planted, cards = [], {}, set()
    for i in range(1_200):
        (area, line), card = number(), f"4{rng.randrange(10**14):014}"
        card += next(d for d in "0123456789" if passes_luhn(card + d))
        dotted = ".".join(re.findall("....", card))
        usual = [f"+1 ({area}) 555-{line}", f"n{i}@mail.example.com", f"10.{i % 250}.3.7", card]
        unusual = [
            [f"({area}) 555-{line}", f"{area}-555-{line}", f"1 ({area}) 555-{line}"][i // 2 % 3], f"n{i} (at) host (dot) org", f"10[.]{i % 250}[.]3[.]7", dotted,
        ]
        text = prose(i, 8)
        for at, part in enumerate(unusual if i % 2 else usual):
            if i % 2:
                planted[i, len(text) + 1, len(text) + 1 + len(part)] = ["phone_like", "email_like", "ip_like", "card_like"][at]
            elif part == card:
                # The fixed pattern misses a card after a word that ends in digits.
                cards.add((i, len(text) + 1, len(text) + 17))
            text += f" {part} {prose(i + at, 6)}"
        rows.append((i, f"{text} on 2021-05-03 12:30 it was 3.14159265358 of 1234567890"))
    # Two cards with one space between them, which the fixed pattern takes for one long number.
    rows += [(2_000 + i, f"{prose(i, 5)} 4465758382889437 4465758382889437 {prose(i + 1, 5)}") for i in range(3)]
    for i, text in rows[-3:]:
        at = text.index("4465")
        planted |= {(i, at, at + 16): "card_like", (i, at + 17, at + 33): "card_like"}
    docs = documents(spark, rows)
    found = find_personal_data(docs, fit_span_model(docs)).collect()
    added = {(r.doc_id, s.start, s.end): s.kind for r in found for s in r.spans if s.kind.endswith("_like")}
    missed = Counter(kind for span, kind in planted.items() if added.get(span) != kind)
    assert sum(missed.values()) <= 0.02 * len(planted), missed
    assert all(added.get(span) == kind for span, kind in planted.items() if span[0] >= 2_000)
    assert len(added.keys() - planted.keys() - cards) <= 0.02 * len(planted)


def test_rare_personal_data_teaches_as_well(spark):
    # Made-up numbers: one document in 5,000 has one in the fixed format, and one lacks the plus.
    text = F.concat(F.lit("und so w"), F.col("id"), F.when(F.col("id") % 5_000 == 0, F.format_string(" +1 (974) 555-%04d zu", F.col("id") % 9973)).otherwise(" zu"))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    docs = docs.union(documents(spark, [(-1, "und so (974) 555-3436 zu")]).select("doc_id", "text"))
    found = find_personal_data(docs, fit_span_model(docs)).where("doc_id = -1").first()
    assert [(s.start, s.kind, s.end) for s in found.spans] == [(7, "phone_like", 21)]


def slow_statistics(text: str) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {at + k for at, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = text.split("\n")
    copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:at] for at, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab#| \n\t\x1cé"), max_size=60))
def test_statistics(text):
    assert text_statistics(text) == slow_statistics(text)


def test_quality_drops_odd_documents_and_keeps_clean_ones(spark):
    good = [(i, prose(i, 120, 5_000)) for i in range(600)]
    bad = [(1_000 + i, prose(i, 120, 5_000).replace(" ", "### ")) for i in range(60)]
    docs = documents(spark, [*good, *bad, *ODD_ROWS[:4]])
    labels = spark.createDataFrame([(i, int(i < 1_000)) for i, _ in [*good, *bad] if i % 2] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    found = score_quality(docs, labels).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert len(found) == 664 and len(kept & {i for i, _ in good}) >= 585 and len(kept & {i for i, _ in bad}) <= 6
    assert all(r.base_failed and not r.kept for r in found if r.doc_id is None)
    assert score_quality(documents(spark, []), labels).count() == 0
    assert score_quality(docs, labels.limit(0)).where("kept").count() == 660
