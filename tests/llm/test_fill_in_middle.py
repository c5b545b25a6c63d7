"""Fill-in-the-middle examples against plain string slicing, and back to their texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.rows import ODD_ROWS, documents, prose
from tradeloom.llm.fill_in_middle import Marks, fill_in_middle, restore_texts


def by_slicing(doc_id: int | None, text: str | None, rate: int, suffix_first: int) -> tuple:
    """The expected (n, form, prefix_chars, middle_chars, output)."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    first, second = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if not text or h[2] % 100 >= rate or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate, suffix_first", [(100, 50), (60, 0), (0, 100)])
def test_examples_equal_slicing_and_give_their_texts_back(spark, rate, suffix_first):
    rng = random.Random(3)
    pieces = ["a", "é", "中", "\n", "\r", "<", "P", ">", "<S>", "<M", "\x1c"]
    rows = [*ODD_ROWS, *((100 + i, "".join(rng.choices(pieces, [4, 4, 4, 6, 1, 2, 2, 2, 0.3, 1, 1], k=rng.randrange(14)))) for i in range(400))]
    rows.append((9_000, "\n".join(prose(i, 40) for i in range(3_000))))
    made = restore_texts(fill_in_middle(documents(spark, rows), rate, suffix_first)).collect()
    got = sorted((row.doc_id is not None, row.doc_id or 0, row.text, *row[1:6]) for row in made)
    want = sorted((doc_id is not None, doc_id or 0, text or "", *by_slicing(doc_id, text, rate, suffix_first)) for doc_id, text in rows)
    assert [repr(row) for row in got] == [repr(row) for row in want]


def test_other_marks(spark):
    marks = Marks("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    rows = [(i, f"one {i}\ntwo\nthree <P>\n") for i in range(20)]
    made = restore_texts(fill_in_middle(documents(spark, rows), marks=marks), marks).collect()
    assert {row.doc_id: row.text for row in made} == dict(rows)
    assert {row.form for row in made} == {"psm", "spm"} and all(row.output.count("<|fim_middle|>") == 1 for row in made)
    for bad in (Marks("x", "x", "y"), Marks("", "a", "b"), Marks("<P>", "<P>x", "<M>"), Marks("aba", "c", "d")):
        with pytest.raises(ValueError):
            bad.encoded()


def test_no_documents(spark):
    assert restore_texts(fill_in_middle(documents(spark, []))).count() == 0
