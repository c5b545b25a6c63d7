"""Token ids in files of independent zstandard frames with a trailing seek table.

Layout of a file: one frame per document with its ids (little-endian unsigned
32-bit integers), one frame with the doc_ids (little-endian signed 64-bit
integers, the smallest for none), and a skippable frame that holds, for each frame
before it, the compressed size, the size and a checksum of the content.  Any
zstandard tool can read the whole file; a reader of a few documents decompresses
only their frames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.common import stored, text_slices
from tradeloom.llm.encoder import packed, text_encoder
from tradeloom.session import new_run_dir

#: Skippable frame: magic number and size; at its end the number of frames, a flag byte and a closing magic number.
HEAD = np.dtype([("magic", "<u4"), ("size", "<u4")])
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
TAIL = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
SKIPPABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
NO_DOC_ID = np.iinfo(np.int64).min


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def location(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path, for workers without a JVM."""
    return fs.FileSystem.from_uri(uri)


class FrameWriter:
    """Appends frames to an open stream and ends it with the seek table."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.compressor, self.entries = stream, zstandard.ZstdCompressor(level=level), []

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.entries.append((len(frame), len(data), checksum(data)))
        self.stream.write(frame)

    def finish(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes()
        tail = np.array([(len(self.entries), HAS_CHECKSUMS, SEEKABLE)], TAIL).tobytes()
        self.stream.write(np.array([(SKIPPABLE, len(table) + len(tail))], HEAD).tobytes() + table + tail)


class FrameReader:
    """Reads single frames of a seekable stream and checks their content."""

    def __init__(self, stream):
        self.stream, size = stream, stream.size()
        stream.seek(size - TAIL.itemsize)
        tail = np.frombuffer(stream.read(TAIL.itemsize), TAIL)[0]
        if tail["magic"] != SEEKABLE or tail["flags"] != HAS_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        length = int(tail["frames"]) * ENTRY.itemsize
        stream.seek(size - TAIL.itemsize - length)
        self.entries = np.frombuffer(stream.read(length), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def frame(self, at: int) -> bytes:
        self.stream.seek(int(self.starts[at]))
        data = self.decompressor.decompress(self.stream.read(int(self.entries["compressed"][at])), int(self.entries["size"][at]))
        if checksum(data) != self.entries["checksum"][at]:
            raise ValueError(f"frame {at} does not match its checksum")
        return data

    def doc_ids(self) -> list[int | None]:
        """The doc_id of each document frame."""
        return [None if i == NO_DOC_ID else i for i in np.frombuffer(self.frame(len(self.entries) - 1), "<i8").tolist()]


def read_documents(uri: str, positions: Iterable[int]) -> list[np.ndarray]:
    """Ids of the documents at these positions of a file; no other frame is decompressed."""
    system, path = location(uri)
    with system.open_input_file(path) as stream:
        reader = FrameReader(stream)
        return [np.frombuffer(reader.frame(at), "<u4") for at in positions]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encode every whole text and write the ids, each document closed by ``end_id``, in ascending doc_id order.

    Returns the list of files: file, first_doc_id, n_docs, n_tokens and ``start``, the number of ids in the
    files before it.  Files that a lost task left behind are not on the list.  A null text counts as empty;
    rows without doc_id come first; rows with one doc_id stay together in no fixed order.  An empty table
    gives no file.  ``folder`` is a URI that all workers can write to, by default a new one below the
    shared checkpoint folder.
    """
    target = folder or new_run_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), packed([end_id])
        system, path = location(target)
        doc_ids, tokens, stream = [], 0, None
        for rows in text_slices(batches):
            if stream is None:
                system.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.ids.zst"
                stream = system.open_output_stream(f"{path}/{name}", compression=None)
                writer = FrameWriter(stream)
            for text in rows.column("text").to_pylist():
                ids = encoder.encode(text or "") + end
                tokens += len(ids) // 4
                writer.add(ids)
            doc_ids += rows.column("doc_id").to_pylist()
        if stream is not None:
            writer.add(np.array([NO_DOC_ID if i is None else i for i in doc_ids], "<i8").tobytes())
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": f"{target}/{name}", "first_doc_id": doc_ids[0], "n_docs": len(doc_ids), "n_tokens": tokens}], FILES
            )

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").orderBy("doc_id")
    files = stored(ordered.mapInArrow(write, "file string, first_doc_id bigint, n_docs bigint, n_tokens bigint"), "token-file-list")
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


FILES = pa.schema([("file", pa.string()), ("first_doc_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, ``start`` (ids of all documents before it) and ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = location(row["file"])
                with system.open_input_file(path) as stream:
                    reader = FrameReader(stream)
                    doc_ids, start = reader.doc_ids(), row["start"]
                    for first in range(0, len(doc_ids), 500):
                        some = doc_ids[first : first + 500]
                        ids = [reader.frame(first + at) for at in range(len(some))]
                        starts = start + np.cumsum([0, *(len(i) // 4 for i in ids)])
                        start = int(starts[-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(some, pa.int64()), pa.array(starts[:-1], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
                        )

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, "doc_id bigint, start bigint, ids binary")
