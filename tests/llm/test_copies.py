"""Exact copies, near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.rows import ODD_ROWS, documents, prose
from tradeloom.llm.components import connected_components
from tradeloom.llm.exact_dedup import add_documents, deduplicate, in_two_deliveries, take_snapshot, text_digests
from tradeloom.llm.fuse import FuseFilter, build_filter
from tradeloom.llm.passages import remove_repeated_passages
from tradeloom.llm import passages, simhash

SPACE = " \t\n\x0b\x0c\r"


def without_space(text: str | None) -> str:
    return "".join(c for c in text or "" if c not in SPACE)


def words_of(text: str | None) -> list[str]:
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [word for word in text.split(" ") if word]


def test_filters_pass_all_keys_and_few_others():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1_000, 60_000):
        keys = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        known = FuseFilter.from_bytes(build_filter(np.concatenate([keys, keys[:5]])).to_bytes())
        assert known.contains(keys).all()
        assert known.contains(rng.integers(0, 1 << 63, 20_000, dtype=np.uint64)).mean() < 0.01
        assert len(known.fingerprints) < 1.3 * n + 200


def test_exact_copies(spark):
    rng = random.Random(2)
    texts = [prose(i, 12) for i in range(30)]
    rows = [*ODD_ROWS, *((100 + i, rng.choice(texts).replace(" ", rng.choice([" ", "  ", "\n"]))) for i in range(300))]
    found = deduplicate(*in_two_deliveries(documents(spark, rows))).collect()
    assert len(found) == len(rows)
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(without_space(text), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    by_digest = {hashlib.sha256(key.encode()).hexdigest(): sorted(group) for key, group in groups.items()}
    for row in found:
        group = by_digest[row.text_sha256]
        keep = None if group[0][1] else group[0][2]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), row.doc_id == keep)


def test_new_documents_meet_several_snapshots(spark):
    digests = lambda rows: text_digests(documents(spark, rows))
    snapshots = [take_snapshot(digests([(1, "a b"), (2, "c")])), take_snapshot(digests([(3, "a  b"), (4, "d")]))]
    found = {r.best.keep_id: r.group_size for r in add_documents(snapshots, digests([(5, "ab"), (6, "d"), (7, "e"), (8, "e")])).collect()}
    assert found == {3: 3, 4: 2, 7: 2}


def test_copies_in_an_empty_table(spark):
    assert deduplicate(*in_two_deliveries(documents(spark, []))).count() == 0
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reached(n: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates(spark):
    rows = [(doc_id, text) for doc_id, text in ODD_ROWS if doc_id != 5]
    for i in range(60):
        words = prose(i // 6, 400).split(" ")
        words[i % 6 * 50] = "changed"
        rows.append((1000 - i, " ".join(words).upper() if i % 2 else " ".join(words)))
    prints = [slow_fingerprint(text) for _, text in rows]
    root = reached(len(rows), [(a, b) for a, b in combinations(range(len(rows)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    ids = lambda at: [rows[i][0] for i in range(len(rows)) if root[i] == root[at] and rows[i][0] is not None]
    want = sorted((row[0] is None, row[0] or 0, f"{prints[at]:016x}", min(ids(at), default=None) or 0) for at, row in enumerate(rows))
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in found) == want
    assert len(set(root)) < len(rows) - 20


def test_tries_find_every_close_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 40, 30), dtype=np.uint64)
    values = np.unique((centres[:, None] ^ flips[0] ^ flips[1] ^ flips[2]).ravel())
    found = [pairs for pairs in simhash.close_pairs(values, np.array([0]), np.array([len(values)]), 2)]
    got = {tuple(sorted(pair)) for left, right in found for pair in zip(left.tolist(), right.tolist())}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert got == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near))) if a < b}
    assert len(got) > 100


def test_large_tries_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_TRIE", 8)
    base = 0x0123456789ABCDEF
    values = sorted({base ^ (1 << a) ^ (1 << b) for a in range(0, 40) for b in range(0, 63, 3)})
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    dealt = simhash.tries(distinct, 2).collect()
    together: dict[tuple, list[int]] = {}
    for row in dealt:
        together.setdefault((row.fixed, row.shared), []).append(row.fingerprint)
    met = {pair for group in together.values() for pair in combinations(sorted(group), 2)}
    assert {pair for pair in combinations(values, 2) if (pair[0] ^ pair[1]).bit_count() <= 2} <= met


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    groups: dict[int, set] = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 140)), [200, 201]]


def test_repeated_passages(spark):
    rng = random.Random(5)
    shared = [prose(50 + i, rng.randrange(15, 45)) for i in range(12)]
    rows = [(100 + i, " ".join([prose(i, rng.randrange(0, 30), 9_999), rng.choice(shared), prose(i + 500, 7), rng.choice(shared)])) for i in range(80)]
    rows += [row for row in ODD_ROWS if row[0] != 7] + [(7, "word " * 300), (290, prose(3, 19)), (291, prose(3, 19))]
    order = sorted({(doc_id, text) for doc_id, text in rows if doc_id is not None}, key=lambda row: row[0])
    seen, want = set(), {}
    for doc_id, text in order:
        words = words_of(text)
        covered = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                covered.update(range(at, at + 20))
            seen.add(window)
        want[doc_id] = (len(words), len(covered), " ".join(word for at, word in enumerate(words) if at not in covered))
    found = remove_repeated_passages(documents(spark, rows, parts=5)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found if r.doc_id is not None} == want
    assert sorted(r.text for r in found if r.doc_id is None) == ["", "a text without a number"]
    assert sum(removed > 0 for _, removed, _ in want.values()) > 50


def test_a_passage_in_every_document_adds_one_place_to_its_group():
    hashes, parts = np.full(5_000, 77, np.uint64), 10
    for later_only, known in ((True, 4_999), (False, 5_000)):
        rows = [row for batch in passages.deal(hashes, np.arange(5_000), np.zeros(5_000, np.int64), parts, later_only) for row in batch.to_pylist()]
        compared, apart = sorted(rows, key=lambda row: row["part"])
        assert compared["part"] == 7 and np.frombuffer(compared["doc_ids"], "<i8").tolist() == [0]
        assert parts <= apart["part"] < 2 * parts and not apart["hashes"] and len(apart["doc_ids"]) == 8 * known


def test_repeated_passages_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_BYTES", 500)
    rows = [(i, f"{prose(i, 30, 9_999)} {prose(i % 7 + 900, 40)}") for i in range(90)]
    found = remove_repeated_passages(documents(spark, rows, parts=6)).collect()
    assert {r.doc_id: r.n_removed >= 40 for r in found} == {i: i >= 7 for i in range(90)}
