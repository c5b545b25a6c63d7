"""Removal of passages that occurred earlier, found by anchors at difference-cover positions.

A window of 20 words is repeated if its words also start earlier: in a document of
smaller doc_id, or further up in the same one.  Hashing all windows of a corpus to
find these would move a hash per word.  Instead, runs of eight words are hashed only
where the position modulo 13 is 0, 1, 3 or 9.  Each difference modulo 13 occurs
between two of these numbers, so two equal windows always share such an anchor at the
same place within the window, however they are aligned.  Only windows around an anchor
that occurs twice are then extended to all of their 20 words and compared.

Both comparisons deal hashes to groups by value.  Each task first settles what repeats
among about a million of its hashes at a time, and sends only the first place of each to
the hash's group.  The other places are already decided and travel apart from it.  So a
passage in every document adds 20 bytes per million hashes to its group, not a place per
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.common import text_slices

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: Text behind one group of hashes; the number of groups grows with the corpus.
GROUP_BYTES = 8_000_000
#: Hashes that a task gathers before it deals them out; more of them share a row, however many groups there are.
DEALT_AT_ONCE = 1_000_000

PACKED = "part bigint, hashes binary, doc_ids binary, starts binary"
PLACES = "doc_id bigint, start int"


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + b
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ h >> np.uint64(29)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` words from each word on, for all that are complete."""
    if length == 1:
        return words
    half, count = length // 2, max(0, len(words) - length + 1)
    short = run_hashes(words, half)
    rest = short if length == 2 * half else run_hashes(words, length - half)
    return combined(short[:count], rest[half : half + count])


class Words:
    """Word hashes of several documents in a row, with each word's document and position."""

    def __init__(self, texts: list[str | None]):
        split = [split_words(text) for text in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        row = np.empty(int(sizes.sum()), object)
        row[:] = [word for words in split for word in words]
        self.hashes = pd.util.hash_array(row, categorize=False) if len(row) else np.zeros(0, np.uint64)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.doc = np.repeat(np.arange(len(texts)), sizes)
        self.position = np.arange(len(row)) - self.first[self.doc]
        self.left = sizes[self.doc] - self.position

    def starts_of_windows(self) -> np.ndarray:
        """Whether a whole window starts at each word."""
        return self.left >= WINDOW


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: what stands between ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def deal_all(found: Iterator[tuple[np.ndarray, ...]], parts: int, later_only: bool) -> Iterator[pa.RecordBatch]:
    """Deal the hashes, doc_ids and starts of many slices of text together."""
    held, size = [], 0
    for places in found:
        held.append(places)
        size += len(places[0])
        if size >= DEALT_AT_ONCE:
            yield from deal(*map(np.concatenate, zip(*held)), parts, later_only)
            held, size = [], 0
    if held:
        yield from deal(*map(np.concatenate, zip(*held)), parts, later_only)


def deal(hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, parts: int, later_only: bool) -> Iterator[pa.RecordBatch]:
    """Send the first place of each hash to the hash's group, and the places already known to be wanted elsewhere.

    Wanted are all places of a repeated hash, or with ``later_only`` all but its first.  Known places need no
    comparison: they travel without their hash, in one row, to one of as many further groups.  Of the others'
    hashes the group takes a part and the rest is sent: 64 bits where it decides, and 32 bits where it only tells
    what to look at closer, which few of a group's hashes share.
    """
    order = np.lexsort((starts, doc_ids, hashes))
    hashes, doc_ids, starts = hashes[order], doc_ids[order], starts[order]
    new_hash = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    new_place = new_hash | np.append(True, (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1]))[: len(hashes)]
    hashes, doc_ids, starts, first = (x[new_place] for x in (hashes, doc_ids, starts, new_hash))
    known = ~first
    if not later_only:
        known[:-1] |= known[1:]
    group = (hashes % np.uint64(parts)).astype(np.int64)
    rest = (hashes // np.uint64(parts)).astype(rest_type(later_only))
    # Chosen by a place, not by a hash, which many tasks may share.
    apart = parts + int((combined(doc_ids[known][:1].astype(np.uint64), starts[known][:1].astype(np.uint64)) % np.uint64(parts)).sum())
    for chosen, group, with_hash in ((first, group, True), (known, np.full(len(hashes), apart), False)):
        some = np.flatnonzero(chosen)
        some = some[np.lexsort((starts[some], doc_ids[some], group[some]))]
        cuts = [0, *(np.flatnonzero(np.diff(group[some])) + 1).tolist(), len(some)]
        rows = [
            {
                "part": int(group[own[0]]),
                "hashes": rest[own].tobytes() if with_hash else b"",
                "doc_ids": doc_ids[own].tobytes(),
                "starts": starts[own].astype("<i4").tobytes(),
            }
            for own in (some[a:b] for a, b in zip(cuts, cuts[1:]))
            if len(own)
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, PACKED_ROWS)


def rest_type(later_only: bool) -> str:
    return "<u8" if later_only else "<u4"


PACKED_ROWS = pa.schema([("part", pa.int64()), ("hashes", pa.binary()), ("doc_ids", pa.binary()), ("starts", pa.binary())])


def settle(dealt: DataFrame, later_only: bool) -> DataFrame:
    """The wanted places of all documents, one row each.

    A document's places come from many groups, so packing them here would make a row per group and document.
    """

    def compare(rows: pa.Table) -> pa.Table:
        own, known = (rows.filter(pa.array([bool(h) == keep for h in rows.column("hashes").to_pylist()], pa.bool_())) for keep in (True, False))
        joined = lambda table, name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        hashes, doc_ids, starts = joined(own, "hashes", rest_type(later_only)), joined(own, "doc_ids", "<i8"), joined(own, "starts", "<i4")
        order = np.lexsort((starts, doc_ids, hashes))
        hashes, doc_ids, starts = hashes[order], doc_ids[order], starts[order]
        again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        moved = np.append(False, (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1]))[: len(hashes)]
        if later_only:
            # Copies of the first place, from rows that repeat a doc_id, are not later ones.
            leader = np.maximum.accumulate(np.where(again, 0, np.arange(len(hashes))))
            wanted = again & ((doc_ids != doc_ids[leader]) | (starts != starts[leader]))
        else:
            wanted = again & moved
            wanted[:-1] |= wanted[1:] & again[1:]
        doc_ids = np.concatenate([doc_ids[wanted], joined(known, "doc_ids", "<i8")])
        starts = np.concatenate([starts[wanted], joined(known, "starts", "<i4")])
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int32())})

    return dealt.groupBy("part").applyInArrow(compare, PLACES)


def with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` with all starts of their doc_id as the array ``places``, null where there are none."""
    return docs.join(places.groupBy("doc_id").agg(F.collect_list("start").alias("places")), "doc_id", "left")


def place_arrays(rows: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    """The places of each document, None where there are none."""
    return (places.values.to_numpy().astype(np.int64) if places.is_valid else None for places in rows.column("places"))


def anchors(docs: DataFrame, parts: int) -> DataFrame:
    """Every document's anchors, dealt by hash."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for rows in text_slices(batches):
            words = Words(rows.column("text").to_pylist())
            hashes = run_hashes(words.hashes, ANCHOR)
            size = len(hashes)
            at = np.flatnonzero(np.isin(words.position[:size] % PERIOD, COVER) & (words.left[:size] >= ANCHOR))
            yield hashes[at], rows.column("doc_id").to_numpy()[words.doc[at]], words.position[at]

    return docs.mapInArrow(lambda batches: deal_all(find(batches), parts, later_only=False), PACKED)


def windows(marked: DataFrame, parts: int) -> DataFrame:
    """The windows around the marked anchors of each document, dealt by the hash of all their words."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        marked_only = (batch.filter(batch.column("places").is_valid()) for batch in batches)
        for rows in text_slices(marked_only):
            words = Words(rows.column("text").to_pylist())
            hashes = run_hashes(words.hashes, WINDOW)
            near = np.zeros(len(words.hashes) + 1, np.int64)
            for doc, marks in enumerate(place_arrays(rows)):
                np.add.at(near, words.first[doc] + np.maximum(marks - (PERIOD - 1), 0), 1)
                np.add.at(near, words.first[doc] + marks + 1, -1)
            size = len(hashes)
            at = np.flatnonzero((np.cumsum(near)[:size] > 0) & (words.left[:size] >= WINDOW))
            yield hashes[at], rows.column("doc_id").to_numpy()[words.doc[at]], words.position[at]

    return marked.mapInArrow(lambda batches: deal_all(extend(batches), parts, later_only=True), PACKED)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the words of windows that occurred earlier.

    Returns doc_id, n_words, n_removed and ``text``, the words that stay joined by one space.  Windows are
    judged on the input, not on what is left.  Null texts have no words, and texts under 20 words lose none.
    Rows without doc_id have no place in the order: they stay whole and remove nothing elsewhere.  Rows that
    repeat a doc_id are one document and do not count as each other's copies.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = texts.where("doc_id is not null and text is not null")
    size = known.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = 1 + size // GROUP_BYTES
    # Both joins take the same rows of ``texts``, so that Spark shuffles the texts once and reads them twice.
    marked = with_places(texts, settle(anchors(known, parts), later_only=False))
    repeated = settle(windows(marked, parts), later_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = [keep_words(text, places) for text, places in zip(rows.column("text").to_pylist(), place_arrays(rows))]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "text"])

    return with_places(texts, repeated).mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def keep_words(text: str | None, starts: np.ndarray | None) -> tuple[int, int, str]:
    """The number of words, how many the windows at ``starts`` cover, and the others joined by one space."""
    words = split_words(text)
    removed = 0
    if starts is not None:
        cover = np.zeros(len(words) + WINDOW + 1, np.int64)
        starts = starts[starts + WINDOW <= len(words)]
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + WINDOW, -1)
        keep = np.cumsum(cover)[: len(words)] == 0
        removed = len(words) - int(keep.sum())
        kept = list(compress(words, keep.tolist()))
    else:
        kept = words
    return len(words), removed, b" ".join(kept).decode("utf-8", "surrogatepass")
