"""Near-duplicates by SimHash: fingerprints of word shingles that differ in few bits.

Distinct fingerprints are joined with themselves in binary tries.  Pairs of nodes
are traversed together from the root; a pair whose prefixes differ in more bits
than allowed is dropped with all that lies below it.  To spread the work, the bits
are cut into one block more than bits may differ: two close fingerprints agree in
a whole block, so each block's value names a trie of its own.  A trie that is too
large is divided in the same way by its free bits, which bounds every trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.common import stored, text_slices
from tradeloom.llm.components import connected_components

SEED = 42
#: Fingerprints in one trie; larger tries are divided until so few bits are free that they cannot be larger.
LARGEST_TRIE = 1 << 13
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 without words.

    Letters A to Z are lower-cased; repeated shingles count each time; a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[at:] for at in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(run, SEED) for run in runs]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint of every whole text, as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = np.array([fingerprint(text, shingle) for text in rows.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def blocks(free: int, parts: int) -> list[int]:
    """Masks that cut the free bits into ``parts`` runs of about equal length."""
    places = [bit for bit in range(64) if free >> bit & 1]
    cuts = [round(at * len(places) / parts) for at in range(parts + 1)]
    return [sum(1 << bit for bit in places[a:b]) for a, b in zip(cuts, cuts[1:])]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def tries(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint in the tries where its partners are: fixed (mask of the shared bits), shared, fingerprint."""
    all_bits = (1 << 64) - 1
    masks = {mask: 64 - mask.bit_count() for mask in blocks(all_bits, max_bits + 1)}
    named = lambda rows, masks: rows.withColumn("fixed", F.explode(F.array(*(F.lit(signed(m)) for m in masks)))).withColumn(
        "shared", F.col("fingerprint").bitwiseAND(F.col("fixed"))
    )
    rows, done = named(distinct, masks), None
    while True:
        rows = stored(rows, "tries")
        large = rows.groupBy("fixed", "shared").count().where(F.col("count") > LARGEST_TRIE).select("fixed", "shared")
        divisible = [mask for mask, free in masks.items() if 1 << free > LARGEST_TRIE]
        large = stored(large.where(F.col("fixed").isin([signed(m) for m in divisible])), "large-tries")
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, ["fixed", "shared"], "left_anti")
        done = small if done is None else done.unionByName(small)
        finer = {mask: [mask | part for part in blocks(all_bits & ~mask, max_bits + 1)] for mask in divisible}
        options = F.create_map(*(x for mask, parts in finer.items() for x in (F.lit(signed(mask)), F.array(*(F.lit(signed(p)) for p in parts)))))
        divided = rows.join(large, ["fixed", "shared"]).select("fingerprint", F.explode(F.element_at(options, F.col("fixed"))).alias("fixed"))
        rows = divided.select("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed")).alias("shared"), "fingerprint")
        masks = {part: 64 - part.bit_count() for parts in finer.values() for part in parts}


def close_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values within one range that differ in at most ``max_bits`` bits.

    ``values`` are unsigned, ascending and distinct within each range, so a trie node is a range too.  All
    tries are traversed together, bit by bit; a node meets itself until its halves part.
    """
    keep = ends - starts > 1
    waiting = [(63, np.stack([starts[keep], ends[keep], starts[keep], ends[keep], np.zeros(keep.sum(), np.int64)]))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            waiting += [(bit, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
        yield left[near], right[near]
        a, b, c, d, errors = pairs = pairs[:, ~single]
        if bit < 0 or not pairs.shape[1]:
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        count, same = ones[bit], a == c
        first, second = b - (count[b] - count[a]), d - (count[d] - count[c])
        children = [
            np.stack([a, first, c, second, errors]),
            np.stack([first, b, second, d, errors]),
            np.stack([a, first, second, d, errors + 1]),
            np.stack([first, b, c, second, errors + 1])[:, ~same],
        ]
        following = np.concatenate(children, axis=1)
        a, b, c, d, errors = following
        alive = (b > a) & (d > c) & (errors <= max_bits) & ~((a == c) & (b - a == 1))
        waiting.append((bit - 1, following[:, alive]))


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items is linked with, directly or not."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, before[left], low)
        np.minimum.at(root, before[right], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            return root


def link_tries(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the close fingerprints of each trie; rows come sorted by trie and fingerprint."""
    held = np.zeros((3, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [rows.shape[1]]])
        values = rows[2].view(np.uint64)
        order = np.lexsort((values, np.repeat(np.arange(len(starts)), ends - starts)))
        values = values[order]
        root = np.arange(len(values))
        for left, right in close_pairs(values, starts, ends, max_bits):
            if len(left):
                both = roots(len(values), np.concatenate([left, np.arange(len(values))]), np.concatenate([right, root]))
                root = both
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)), pa.array(values[root[linked]].view(np.int64))], ["a", "b"])

    for batch in batches:
        rows = np.concatenate([held, np.stack([batch.column(name).to_numpy() for name in ("fixed", "shared", "fingerprint")])], axis=1)
        last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0)) if rows.shape[1] else []
        end = int(last[-1]) + 1 if len(last) else 0
        if end:
            yield links(np.ascontiguousarray(rows[:, :end]))
        held = rows[:, end:]
    if held.shape[1]:
        yield links(np.ascontiguousarray(held))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest doc_id reached over links, the document's own included.  Returns doc_id, fingerprint (16
    hexadecimal digits) and component_id.  Null texts and texts without words have fingerprint 0 and link
    like any other, and so do repeated rows.  Rows without doc_id link others but never name a component
    unless all of it is without.  Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    dealt = tries(distinct.select("fingerprint"), max_bits).repartition("fixed", "shared").sortWithinPartitions("fixed", "shared")
    links = dealt.select("fixed", "shared", "fingerprint").mapInArrow(lambda rows: link_tries(rows, max_bits), "a bigint, b bigint")
    members = connected_components(links).withColumnRenamed("node", "fingerprint")
    placed = stored(distinct.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "placed-fingerprints")
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(placed.join(firsts, "component").select("fingerprint", "component_id"), "fingerprint-components")
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
