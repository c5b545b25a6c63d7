"""BPE encoding with reuse of content-defined chunks, and decoding.

A rolling hash over the last characters cuts texts into chunks, so that equal
passages of different documents give equal chunks wherever they stand.  A worker
encodes each distinct chunk once.  A cut may fall inside a word, so the ids near
it can be wrong.  Each join is repaired: the text from the left chunk's last sure
token boundary to the right chunk's first one is encoded anew, and a chunk
without such a boundary is taken into the repaired text as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.common import text_slices
from tradeloom.llm.encoder import TextEncoder, text_encoder

#: A token always ends where white space follows another character, whatever stands around.
#: White space is as the tokenizer has it: Python's without four separator controls.
FIRST_BOUNDARY = re.compile(r"[\S\x1c-\x1f](?=[^\S\x1c-\x1f])")
LAST_BOUNDARY = re.compile(r"(?s:.*)[\S\x1c-\x1f](?=[^\S\x1c-\x1f])")

#: A cut falls where the hash of the last 16 characters is under one in 256.
WINDOW_STEPS = ((1, 0x9E3779B1), (2, 0x85EBCA77), (4, 0xC2B2AE3D), (8, 0x27D4EB2F))
CUT_BELOW = np.uint32(1 << 24)
BLOCK = 1 << 20
REMEMBERED = 60_000
LONGEST_REMEMBERED = 2_048


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end, by the content before each end only."""
    ends, overlap = [], 15
    for at in range(0, len(text), BLOCK):
        first = max(0, at - overlap)
        value = np.frombuffer(text[first : at + BLOCK].encode("utf-32-le"), "<u4") * np.uint32(0x165667B1)
        for shift, factor in WINDOW_STEPS:
            value[shift:] = value[shift:] + value[:-shift] * np.uint32(factor)
        cuts = np.flatnonzero((value ^ value >> np.uint32(15)) * np.uint32(0x2C1B3C6D) < CUT_BELOW) + first + 1
        ends += cuts[cuts > at].tolist()
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


class Chunk(NamedTuple):
    """A chunk's text up to its first sure boundary, the ids from there to its last one, and the text after it.

    ``ids`` is None if the chunk has no sure boundary; ``head`` is then the whole chunk.
    """

    head: str
    ids: bytes | None
    tail: str


class ChunkedEncoder:
    """Encodes whole texts chunk by chunk and remembers chunks up to a fixed number."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder
        self.chunks: dict[str, Chunk] = {}

    def chunk(self, text: str) -> Chunk:
        known = self.chunks.get(text)
        if known is None:
            first = FIRST_BOUNDARY.search(text)
            if first:
                start, end = first.end(), LAST_BOUNDARY.match(text).end()
                known = Chunk(text[:start], self.encoder.encode_plain(text[start:end]), text[end:])
            else:
                known = Chunk(text, None, "")
            if len(text) <= LONGEST_REMEMBERED:
                if len(self.chunks) >= REMEMBERED:
                    self.chunks.clear()
                self.chunks[text] = known
        return known

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, as the tokenizer gives them for the text in one piece."""
        return b"".join(self.encoder.special.get(part) or self.encode_plain(part) for part in self.encoder.split_special(text))

    def encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        parts, unsure, start = [], [], 0
        for end in chunk_ends(text):
            head, ids, tail = self.chunk(text[start:end])
            unsure.append(head)
            if ids is not None:
                parts += [self.encoder.encode_plain("".join(unsure)), ids]
                unsure = [tail]
            start = end
        return b"".join([*parts, self.encoder.encode_plain("".join(unsure))])


@lru_cache(maxsize=2)
def chunked_encoder(path: str) -> ChunkedEncoder:
    """The worker's chunk encoder for a tokenizer file."""
    return ChunkedEncoder(text_encoder(path))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    A null text has the ids of an empty one, which are none.  Repeated rows and rows without doc_id are
    encoded like any other; other columns are ignored.  ``tokenizer`` is a byte-level tokenizer file that
    every worker can read at this path.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunked_encoder(tokenizer)
        for rows in text_slices(batches):
            ids = [encoder.encode(text or "") for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ``ids`` and their decoded ``text``, special tokens included; null ids count as none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for rows in text_slices(batches, "ids"):
            texts = [encoder.decode(ids or b"") for ids in rows.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, text string")
