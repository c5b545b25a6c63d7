"""Every stage of the corpus pipeline on documents whose ids repeat or are missing."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_ROWS, documents, prose

#: A unique text shares its doc_id with a copy, copies lack a doc_id, and one row stands there twice.
ROWS = [
    (1, "a unique text"), (1, "copied text"), (2, "copied  text"), (None, "nameless text"), (None, "nameless  text"), (None, "another text"),
    (3, "twice the same"), (3, "twice the same"), (4, prose(7, 300)), (5, prose(7, 300) + " end"), (4, prose(8, 300)), (6, None), (7, ""),
]


def texts(df) -> list[str]:
    return sorted("".join((row.text or "").split()) for row in df.collect())


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_every_distinct_text_survives(spark, stage):
    docs = documents(spark, ROWS)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    distinct = {"".join((text or "").split()) for _, text in ROWS}
    if stage is corpus_pipeline.drop_near_copies:
        long = {"".join(text.split()) for _, text in ROWS[8:10]}
        found = texts(kept)
        assert len(set(found) & long) in (1, 2)
        # Fingerprints tell white space between words apart from none, but not its kind.
        assert sorted(set(found) - long) == sorted(distinct - long) and len(found) == len(set(found))
    else:
        assert texts(kept) == sorted(distinct)
        assert {row.doc_id for row in kept.where("text like 'copied%'").collect()} == {2}


def test_stages_follow_each_other(spark):
    docs = documents(spark, [*ROWS, *ODD_ROWS, *((100 + i, prose(i, 80), "aa", f"s{i % 2}") for i in range(60))])
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "")
        if name != "tokens":
            assert docs.columns == before.columns
        docs = corpus_pipeline.stored(docs, name)
    assert docs.count() > 0


def test_no_documents(spark):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), "").count() == 0
