"""Chunked encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import ODD_ROWS, documents, prose
from tradeloom.llm.bpe import ChunkedEncoder, chunk_ends, decode_documents, encode_documents
from tradeloom.llm.encoder import default_tokenizer, packed, text_encoder
from tradeloom.llm.token_files import location, read_documents, read_token_files, write_token_files

LIBRARY = Tokenizer.from_file(default_tokenizer())
TRICKY = st.text(st.sampled_from("ab'sé1 \n\t\x0b\x1c\x1f\x85  　中.!<|>"), max_size=60)


def expected(text: str) -> bytes:
    return packed(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.one_of(TRICKY, st.text(max_size=60), st.just("a <|endoftext|>  b<|endoftext|>")))
def test_pieces_and_chunks_encode_like_the_library(text):
    encoder = text_encoder(default_tokenizer())
    assert encoder.encode(text) == expected(text)
    chunked = ChunkedEncoder(encoder)
    chunked_text = text * 20
    assert chunked.encode(chunked_text) == expected(chunked_text)
    assert encoder.decode(expected(text)) == LIBRARY.decode(LIBRARY.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)


def test_chunks_depend_on_content_only():
    passage = prose(3, 2_000)
    first, second = ("a b " + passage), (prose(4, 500) + passage)
    cuts = lambda text: {end - (len(text) - len(passage)) for end in chunk_ends(text)}
    assert {end for end in cuts(first) if end > 20} == {end for end in cuts(second) if end > 20}
    assert len(chunk_ends(first)) > 10


def test_whole_tables_survive_the_round_trip(spark):
    rows = [*ODD_ROWS, *((100 + i, prose(i, 300)) for i in range(40))]
    tokenizer = default_tokenizer()
    found = decode_documents(encode_documents(documents(spark, rows), tokenizer), tokenizer).collect()
    want = sorted((doc_id is None, doc_id or 0, expected(text or ""), text or "") for doc_id, text in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, bytes(r.ids), r.text) for r in found) == want


def test_token_files_hold_all_documents_in_order(spark):
    rows = [row for row in [*ODD_ROWS, *((100 + i, prose(i, 300)) for i in range(60))] if row[0] != 5 and row[0] is not None]
    files = write_token_files(documents(spark, rows), default_tokenizer())
    found = {r.doc_id: r for r in read_token_files(files).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = expected(text or "") + packed([0])
        assert (found[doc_id].start, zlib.crc32(bytes(found[doc_id].ids))) == (start, zlib.crc32(ids))
        start += len(ids) // 4
    assert len(found) == len(rows)


def test_single_documents_and_plain_zstandard_readers(spark):
    files = write_token_files(documents(spark, [(i, prose(i, 50)) for i in range(9)]), default_tokenizer()).orderBy("first_doc_id").collect()
    ids = read_documents(files[0].file, [0])
    assert ids[0].tobytes() == expected(prose(0, 50)) + packed([0])
    system, path = location(files[0].file)
    with system.open_input_file(path) as stream:
        data = stream.read()
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert hashlib.sha256(whole[: len(ids[0]) * 4]).digest() == hashlib.sha256(ids[0].tobytes()).digest()
    broken = bytearray(data)
    broken[len(data) - 12] ^= 1
    with system.open_output_stream(path + ".broken", compression=None) as stream:
        stream.write(bytes(broken))
    with pytest.raises((ValueError, zstandard.ZstdError)):
        read_documents(files[0].file + ".broken", range(files[0].n_docs + 1))


def test_rows_without_doc_id_repeated_rows_and_empty_tables(spark):
    files = write_token_files(documents(spark, [(None, "b"), (5, "one"), (5, "one"), (None, None)]), default_tokenizer())
    assert [r.doc_id for r in read_token_files(files).orderBy("start").collect()] == [None, None, 5, 5]
    assert read_token_files(write_token_files(documents(spark, []), default_tokenizer())).count() == 0
    assert encode_documents(documents(spark, []), default_tokenizer()).count() == 0
    assert np.frombuffer(text_encoder(default_tokenizer()).encode(""), "<u4").size == 0
