"""Web pages in WARC archives with a two-level capture index.

Every page is a record of its own, a gzip member that can be read without the rest
of its file.  Pages whose payload another page has already are ``revisit`` records
without payload.  The index sorts all captures by the URL's key, whose host is
reversed so that a site's pages lie together, and keeps them in compressed blocks.
A sparse directory names each block's first key.  A reader finds a URL's blocks by
binary search in the directory, its captures by binary search in the blocks, and
then reads only the byte ranges of those records.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.common import stored, text_slices
from tradeloom.llm.token_files import location
from tradeloom.session import new_run_dir

#: Shorter payloads are always stored; a revisit record would save nothing.
LEAST_SHARED_BYTES = 100
#: A task begins a new archive file when one has this size.
FILE_BYTES = 1 << 30
#: Captures in an index block.  Very large archives have longer blocks, so that the directory stays within MOST_BLOCKS.
BLOCK_CAPTURES, MOST_BLOCKS = 3000, 1 << 17
#: Bytes of a block's first key that the directory keeps; enough to bound its size, and searches allow for the cut.
DIRECTORY_KEY_BYTES = 200
#: Neighbouring records are read together up to this many bytes, and dealt to tasks in stretches of this size.
READ_BYTES, STRETCH_BYTES = 4 << 20, 64 << 20
#: Index blocks that one task searches.
BLOCKS_AT_ONCE = 64

CAPTURE = "file string, offset bigint, length bigint"
RECORD = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ]
)
RECORD_COLUMNS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def printable(url: str) -> bytes:
    """The URL with control characters and spaces as %XX, so that it fits into a header line or an index line."""
    return re.sub(rb"[\x00-\x20\x7f]", lambda found: b"%%%02X" % found[0][0], url.encode())


def url_key(url: str | None) -> bytes:
    """The sort key of a URL: its reversed host, a bracket, then path and query.

    Scheme, user, port, fragment and the case of the host don't matter.  A missing URL has the empty key.
    """
    if url is None:
        return b""
    host, path = re.match(rb"(?:(?:[^:/?#]*:)?//(?:[^/?#]*@)?([^/?#:]*)(?::\d*)?)?([^#]*)", printable(url)).groups()
    return b",".join(reversed((host or b"").lower().split(b"."))) + b")" + (path or b"/")


def repeated_payloads(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """The pages whose payload a page of smaller page_id has too: page_id, digest, refers_to and refers_url.

    Only digests are shuffled.  Rows without page_id refer to no page, and none refers to them.
    """
    digests = stored(
        pages.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "url", F.sha2("html", 256).alias("digest")),
        "payload-digests",
    )
    groups = digests.groupBy("digest").agg(F.count("*").alias("_n"), F.min(F.struct("page_id", "url")).alias("_first")).where("_n > 1")
    shared = digests.join(groups, "digest").where(F.col("page_id") > F.col("_first.page_id"))
    return shared.select("page_id", "digest", F.col("_first.page_id").alias("refers_to"), F.col("_first.url").alias("refers_url")).distinct()


def make_record(page: dict, captured_at: str, archive_id: uuid.UUID) -> bytes:
    """One WARC record: a response with the page's payload, or a revisit of the page that ``refers_to`` names."""
    payload, revisit = page["html"] or b"", page["refers_to"] is not None
    record_id = lambda page_id: b"<urn:uuid:%s>" % str(uuid.uuid5(archive_id, str(page_id))).encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = [
        (b"WARC-Type", b"revisit" if revisit else b"response"),
        (b"WARC-Record-ID", record_id(page["page_id"] if page["page_id"] is not None else uuid.uuid4())),
        (b"WARC-Date", captured_at.encode()),
        (b"WARC-Payload-Digest", b"sha256:" + hashlib.sha256(payload).hexdigest().encode()),
        (b"Content-Type", b"application/http; msgtype=response"),
        (b"Content-Length", b"%d" % len(block)),
    ]
    if page["url"] is not None:
        fields.append((b"WARC-Target-URI", printable(page["url"])))
    if page["page_id"] is not None:
        fields.append((b"Page-ID", b"%d" % page["page_id"]))
    if revisit:
        fields += [
            (b"WARC-Profile", b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            (b"WARC-Refers-To", record_id(page["refers_to"])),
            (b"WARC-Refers-To-Date", captured_at.encode()),
            (b"Refers-To-Page-ID", b"%d" % page["refers_to"]),
        ]
        if page["refers_url"] is not None:
            fields.append((b"WARC-Refers-To-Target-URI", printable(page["refers_url"])))
    return b"WARC/1.1\r\n" + b"".join(b"%s: %s\r\n" % field for field in fields) + b"\r\n" + block + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[bytes, bytes]:
    return dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD`` from one WARC record; an error if a payload does not match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    http, _, payload = rest[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields[b"WARC-Payload-Digest"].removeprefix(b"sha256:").decode(), fields[b"WARC-Type"].decode()
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields[b'WARC-Record-ID'].decode()} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    url = fields.get(b"WARC-Target-URI")
    return (
        number(b"Page-ID"), None if url is None else url.decode(), kind, number(b"Refers-To-Page-ID"),
        int(header_fields(http)[b"Content-Length"]), digest, payload if kind == "response" else None,
    )


def write_records(pages: DataFrame, folder: str, captured_at: dt.datetime, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every page as a record of an archive file below ``folder``; returns url_key, page_id and place of each.

    Files that a lost task left behind are in no result.
    """
    revisits = repeated_payloads(pages)
    chosen = pages.selectExpr("cast(page_id as bigint) as page_id", "url", "html", "sha2(html, 256) as digest")
    chosen = chosen.join(revisits, ["page_id", "digest"], "left").drop("digest")
    at, archive_id = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"), uuid.uuid4()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = location(folder)
        stream, offset = None, 0
        for rows in text_slices(batches, "html"):
            rows = rows.set_column(rows.schema.get_field_index("html"), "html", rows.column("html").cast(pa.binary()))
            places = []
            for page in rows.to_pylist():
                if stream is None or offset >= file_bytes:
                    if stream is not None:
                        stream.close()
                    system.create_dir(path, recursive=True)
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = system.open_output_stream(f"{path}/{name}", compression=None)
                member = gzip.compress(make_record(page, at, archive_id), 4, mtime=0)
                stream.write(member)
                places.append((url_key(page["url"]), page["page_id"], f"{folder}/{name}", offset, len(member)))
                offset += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*places)], ["url_key", "page_id", "file", "offset", "length"])
        if stream is not None:
            stream.close()

    return stored(chosen.mapInArrow(write, f"url_key binary, page_id bigint, {CAPTURE}"), "captures")


def write_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> None:
    """Sort the captures by key into compressed blocks below ``folder``, and write the directory of the blocks.

    Captures of one URL are sorted by page_id and may fill many blocks, so a busy URL is no task of its own.
    """
    per_block = max(block_captures, captures.count() // MOST_BLOCKS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = location(folder)
        stream, offset, held = None, 0, []

        def block(rows: list[dict]) -> pa.RecordBatch:
            nonlocal offset
            lines = (row["url_key"] + b" " + json.dumps([row["page_id"], row["file"], row["offset"], row["length"]]).encode() for row in rows)
            data = gzip.compress(b"\n".join(lines), 4, mtime=0)
            stream.write(data)
            offset += len(data)
            entry = {"first_key": rows[0]["url_key"][:DIRECTORY_KEY_BYTES], "file": f"{folder}/{name}", "offset": offset - len(data), "length": len(data)}
            return pa.RecordBatch.from_pylist([entry])

        for batch in batches:
            held += batch.to_pylist()
            if held and stream is None:
                system.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.captures.gz"
                stream = system.open_output_stream(f"{path}/{name}", compression=None)
            while len(held) >= per_block:
                yield block(held[:per_block])
                held = held[per_block:]
        if held:
            yield block(held)
        if stream is not None:
            stream.close()

    blocks = captures.orderBy("url_key", "page_id").mapInArrow(write, f"first_key binary, {CAPTURE}")
    blocks.write.parquet(f"{folder}/directory")


def write_archive(pages: DataFrame, folder: str | None = None, captured_at: dt.datetime | None = None) -> str:
    """Write pages (page_id, url, html) as WARC files with their index; returns the folder.

    Of equal payloads of at least 100 bytes, the page of smallest page_id is a ``response`` and the others
    ``revisit`` it; shorter payloads and rows without page_id are always responses.  Repeated rows of one
    page are written alike.  A null html is an empty payload, a null URL has the empty key.  An empty table gives
    an archive without records.  Other columns are ignored.  ``folder`` is a URI that all workers can write to, by default a
    new one below the shared checkpoint folder; ``captured_at`` is in UTC, now by default.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archive")
    captures = write_records(pages, folder, captured_at or dt.datetime.now(dt.timezone.utc))
    write_index(captures, folder)
    return folder


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """The places (file, offset, length) of all captures of the URLs in column ``url``, each once."""
    blocks = urls.sparkSession.read.schema(f"first_key binary, {CAPTURE}").parquet(f"{folder}/directory")
    directory = blocks.orderBy("first_key").toArrow()
    first_keys = directory.column("first_key").to_pylist()
    places = directory.select(["file", "offset", "length"]).to_pylist()

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in {url_key(url) for url in batch.column("url").to_pylist()}:
                # Captures of a key may begin in the last block whose first key is smaller.
                start = max(bisect_left(first_keys, key[:DIRECTORY_KEY_BYTES]) - 1, 0)
                found = np.arange(start, bisect_right(first_keys, key[:DIRECTORY_KEY_BYTES]), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([key] * len(found), pa.binary())], ["block", "url_key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, keys, lines = None, [], []
        for batch in batches:
            found = []
            for number, key in zip(batch.column("block").to_pylist(), batch.column("url_key").to_pylist()):
                if number != opened:
                    system, path = location(places[number]["file"])
                    with system.open_input_file(path) as stream:
                        data = stream.read_at(places[number]["length"], places[number]["offset"])
                    lines = [line.split(b" ", 1) for line in gzip.decompress(data).split(b"\n")]
                    opened, keys = number, [line[0] for line in lines]
                found += (json.loads(line[1])[1:] for line in lines[bisect_left(keys, key) : bisect_right(keys, key)])
            files, offsets, lengths = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())], ["file", "offset", "length"])

    requests = urls.select("url").distinct().mapInArrow(locate, "block int, url_key binary").distinct()
    # The rows are tiny, the blocks and records behind them are not; so both searches name the number of their tasks.
    return requests.repartition(1 + len(places) // BLOCKS_AT_ONCE, "block").sortWithinPartitions("block").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """The records at the given places, a written table, with the columns of ``RECORD``; neighbours are read in one request.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for revisits, whose payload is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, (offsets, lengths) = batch.column("file").to_pylist(), (batch.column(name).to_numpy() for name in ("offset", "length"))
            at = 0
            while at < len(files):
                end = at + 1
                while end < len(files) and files[end] == files[at] and offsets[end] == offsets[end - 1] + lengths[end - 1] and offsets[end] - offsets[at] < READ_BYTES:
                    end += 1
                system, path = location(files[at])
                with system.open_input_file(path) as stream:
                    data = memoryview(stream.read_at(int(offsets[end - 1] + lengths[end - 1] - offsets[at]), int(offsets[at])))
                starts = offsets[at:end] - offsets[at]
                records = [parse_record(gzip.decompress(data[start : start + length])) for start, length in zip(starts, lengths[at:end])]
                yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*records), RECORD)], schema=RECORD)
                at = end

    tasks = 1 + (captures.agg(F.sum("length")).first()[0] or 0) // STRETCH_BYTES
    stretches = captures.repartition(tasks, "file", F.floor(F.col("offset") / STRETCH_BYTES))
    return stretches.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_COLUMNS)


def read_pages(urls: DataFrame, folder: str) -> DataFrame:
    """All archived records of the URLs in column ``url``, found through the index."""
    return read_records(stored(find_captures(urls, folder), "found-captures"))
