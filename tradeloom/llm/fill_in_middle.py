"""Fill-in-the-middle examples: a text cut twice at line ends, with its middle moved to the end.

A model that learns from them can later write the missing middle between two
given parts.  Three marks tell the parts apart.  They are inserted into the text's
bytes in place, and the parts then change places by rotations, each made of three
reversals.  The same rotations bring an example back to its text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tradeloom.llm.common import text_slices


class Marks(NamedTuple):
    """What stands before each part of an example."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def encoded(self) -> list[bytes]:
        """The marks as bytes; an error if they could be mistaken for each other where they meet text."""
        marks = [mark.encode() for mark in self]
        overlap = any((a != b and a in b) or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))) for a, b in product(marks, marks))
        if overlap or len(set(marks) - {b""}) < len(marks):
            raise ValueError(f"marks must be distinct and must not overlap: {list(self)}")
        return marks


class Example(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def exchange(text: bytearray, start: int, cut: int, end: int) -> None:
    """Let the neighbours ``text[start:cut]`` and ``text[cut:end]`` change places."""
    for first, last in ((start, cut), (cut, end), (start, end)):
        text[first:last] = text[first:last][::-1]


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes but those that continue a character."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def make_example(text: bytes, key: str, marks: list[bytes], rate: int, suffix_first: int) -> Example:
    """The example of one text; ``key`` alone decides on cuts and form."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    n = len(ends)
    one, other, chosen, order = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    if not text or chosen % 100 >= rate or any(mark in text for mark in marks):
        return Example(n, "plain", None, None, text)
    cuts = sorted((one % (n + 1), other % (n + 1)))
    first, second = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
    before, after, between = marks
    out = bytearray(text)
    out[second:second] = after
    out[first:first] = between
    out[0:0] = before
    middle_at, suffix_at = len(before) + first, len(before) + len(between) + second
    exchange(out, middle_at, suffix_at, len(out))
    form = "psm"
    if order % 100 < suffix_first:
        exchange(out, 0, middle_at, middle_at + len(out) - suffix_at)
        form = "spm"
    return Example(n, form, characters(text[:first]), characters(text[first:second]), bytes(out))


def restore(output: bytes, form: str, marks: list[bytes]) -> bytes:
    """The text of an example, by the same rotations backwards."""
    if form == "plain":
        return output
    before, after, between = marks
    text = bytearray(output)
    if form == "spm":
        exchange(text, 0, text.index(before), text.index(between))
    start, cut = text.index(after), text.index(between)
    exchange(text, start, cut, len(text))
    suffix_at = start + len(text) - cut
    del text[suffix_at : suffix_at + len(after)]
    del text[start : start + len(between)]
    del text[: len(before)]
    return bytes(text)


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7, marks: Marks = Marks()) -> DataFrame:
    """One example per document: doc_id, n (lines), form, prefix_chars, middle_chars and output.

    ``rate`` percent of the documents are rearranged, the others stay ``plain``.  So do empty texts and texts
    that hold a mark, since their example could not be read back.  Of the rearranged ones, ``suffix_first``
    percent begin with the suffix (``spm``: suffix, prefix, middle), the others with the prefix (``psm``).
    Cuts and form depend on ``seed`` and doc_id alone, so repeated rows give equal examples, and rows without
    doc_id are all cut by the same numbers.  A null text counts as empty.  Other columns are ignored.
    """
    encoded = marks.encoded()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            ids = rows.column("doc_id")
            texts = rows.column("text").cast(pa.binary()).to_pylist()
            made = [
                make_example(text or b"", f"{seed}:{'' if doc_id is None else doc_id}", encoded, rate, suffix_first)
                for doc_id, text in zip(ids.to_pylist(), texts)
            ]
            n, form, prefix, middle, output = zip(*made)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).view(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    columns = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(make, columns)


def restore_texts(examples: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """Adds to the rows of ``examples`` the ``text`` that each was made from, rebuilt from output and form alone."""
    encoded = marks.encoded()

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "output"):
            outputs = rows.column("output").cast(pa.binary()).to_pylist()
            texts = [restore(output, form, encoded) for output, form in zip(outputs, rows.column("form").to_pylist())]
            yield rows.append_column("text", pa.array(texts, pa.binary()).view(pa.string()))

    return examples.mapInArrow(rebuild, StructType([*examples.schema.fields, StructField("text", StringType())]))
