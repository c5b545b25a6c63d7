"""Personal data by fixed patterns and by boosted trees over candidate spans.

Generous generators propose overlapping spans that look like contact, network or
card data: numbers without a plus, cards with dots, written-out addresses.  What
no way of writing could make right, such as a wrong check digit, is left out.
Boosted trees judge the rest by format and context.  They learn from the spans of
the fixed patterns, rewritten in the ways that the patterns miss, against dates,
decimals, plain numbers and code of the same characters.  Unusual spans of the
corpus itself teach nothing, so they are found however common they are.  A
threshold per kind is calibrated to the wanted precision; a kind that never
reaches it adds no span.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.boosting import BoostedTrees
from tradeloom.llm.common import hash_fraction, stored, text_slices
from tradeloom.llm.pii_rules import NOT_DIGITS, RULES, base_spans, passes_luhn

#: Generators of candidates; each may overlap with the others.
GENERATORS = {
    "email": re.compile(
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\((?:at|AT)\)|\[(?:at|AT)\]) ?"
        r"[A-Za-z0-9-]{1,63}(?:(?:\.| \. | ?\((?:dot|DOT)\) ?| ?\[(?:dot|DOT)\] ?)[A-Za-z0-9-]{1,63}){1,8}"
    ),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{2,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?<![^\W\d_](?=[0-9]{1,3} ))(?:\+|00|\()?[0-9](?:[ ()./-]{0,2}[0-9]){8,14}(?![0-9])"),
}
#: The kinds of added spans: like the base kind, but not in its fixed format.
ADDED = {kind: f"{kind}_like" for kind in RULES}
CONTEXT_CHARS = 24
N_FEATURES = 17
#: The least probability that any kind needs.
LEAST_CHANCE = 0.9
WORDS = re.compile(r"[^\W\d_]+")
#: A span of a fixed pattern with its surroundings, and those of a gap elsewhere in the text.
KNOWN = pa.schema({"kind": pa.int32(), **dict.fromkeys(("before", "span", "after", "far_before", "far_after"), pa.string())})
KNOWN_SCHEMA = "kind int, before string, span string, after string, far_before string, far_after string"


def span_features(text: str, start: int, end: int, kind: int) -> list[int]:
    """Format and context of a span as integers from 0 to 63."""
    span = text[start:end].lstrip("+")
    groups = [len(group) for group in re.split("[^0-9]+", span) if group]
    before = WORDS.findall(text[max(0, start - CONTEXT_CHARS) : start])
    after = WORDS.findall(text[end : end + CONTEXT_CHARS])
    brackets = span.count("(") + span.count("[")
    domain = WORDS.findall(span)[-1:] if not brackets else []
    values = [
        kind, len(span), sum(groups), len(groups), max(groups, default=0), groups[0] if groups else 0, groups[-1] if groups else 0,
        span.count("."), span.count("-"), span.count(" "), brackets, sum(map(str.isalpha, span)),
        1 + zlib.crc32(before[-1].lower().encode()) % 62 if before else 0,
        1 + zlib.crc32(after[0].lower().encode()) % 62 if after else 0,
        0 if start == 0 else 1 + text[start - 1].isspace() + 2 * text[start - 1].isalnum(),
        0 if end >= len(text) else 1 + text[end].isspace() + 2 * text[end].isalnum(),
        1 + zlib.crc32(domain[0].lower().encode()) % 62 if domain else 0,
    ]
    return [min(63, value) for value in values]


def possible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether the span can be of its kind in some way of writing."""
    span = text[start:end]
    if kind == "email":
        return bool(re.search("[A-Za-z]{2}$", span))
    if kind == "ip":
        return all(int(part) <= 255 for part in re.findall("[0-9]+", span))
    if span.isdigit() and (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()):
        return False
    return kind == "phone" or passes_luhn(NOT_DIGITS.sub("", span))


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Proposed spans as (index of the kind, start, end)."""
    for at, (kind, pattern) in enumerate(GENERATORS.items()):
        if kind != "email" or "@" in text or "(at)" in text.lower() or "[at]" in text.lower():
            for match in pattern.finditer(text):
                if possible(kind, text, *match.span()):
                    yield at, *match.span()


def other_forms(kind: str, span: str, words: list[str]) -> list[str]:
    """A span of a fixed pattern, written in ways that the pattern does not know; ``words`` make further addresses."""
    digits = NOT_DIGITS.sub("", span)
    if kind == "email":
        name, host = span.rsplit("@", 1)
        round_dots, square_dots = host.replace(".", " (dot) "), host.replace(".", "[dot]")
        forms = [f"{name} (at) {round_dots}", f"{name}[at]{square_dots}", f"{name} [at] {host}", f"{name}(at){host}", f"{name} @ {host}"]
        for a, b, c in list(zip(words, words[1:], words[2:]))[:1]:
            forms += [f"{a} (at) {b} (dot) {c}", f"{a}[at]{b}[dot]{c}", f"{a} [at] {b}.{c}", f"{a} @ {b}.{host.rsplit('.', 1)[-1]}"]
    elif kind == "ip":
        forms = [span.replace(".", "[.]"), "[.]".join(span.rsplit(".", 1))]
    elif kind == "card":
        forms = [".".join(re.findall("[0-9]{1,4}", digits)), ".".join((digits[:4], digits[4:10], digits[10:]))]
    else:
        national = re.sub(r"^\+[0-9]{1,3}[ ().-]+(?=[0-9])", "", span)
        grouped = [sign.join(re.findall("[0-9]+", part)) for part in (national, span) for sign in "-. "]
        bracketed = re.sub(r"^([0-9]+)[ ().-]+", r"(\1) ", national)
        forms = [span[1:], f"00{span[1:]}", f"0{national}", bracketed, *grouped, f"00{grouped[-1]}", digits, NOT_DIGITS.sub("", national)]
    return [form for form in dict.fromkeys(forms) if GENERATORS[kind].fullmatch(form)]


def lookalikes(kind: str, span: str, words: list[str]) -> list[str]:
    """Other data that the generator of the kind proposes too, made from the span's digits or from ``words``."""
    d = NOT_DIGITS.sub("", span)
    if kind == "email":
        forms = [f"{a} @ {b}.{c}" for a, b, c in zip(words, words[1:], words[2:])][:1]
    elif kind == "card":
        forms = [f"{d[:4]}.{d[4:]}", d[:12], d[:13]]
    elif kind == "phone":
        date = f"20{d[:2]}-{d[2:4]}-{d[4:6]}"
        threes, fours = re.findall("[0-9]{1,3}", d), re.findall("[0-9]{1,4}", d)
        forms = [d, d[-10:], f"{date} {d[6:8]}", f"{date} {d[6:10]}", f"{d[0]}.{d[1:]}", f"{d[:3]}.{d[3:]}", " ".join(d), ".".join(threes), ".".join(fours), " ".join(fours)]
    else:
        forms = []
    return [form for form in forms if GENERATORS[kind].fullmatch(form)]


def lessons(kind: int, before: str, span: str, after: str, far_before: str, far_after: str) -> tuple[list[list[int]], list[bool]]:
    """Features and answers from one span: its other forms in its own place, and lookalikes elsewhere in the text."""
    name = list(RULES)[kind]
    words = re.findall(r"\b[A-Za-z]{2,}\b", f"{far_before} {far_after}")
    planted = [(before, form, after, True) for form in other_forms(name, span, words)]
    planted += [(far_before, form, far_after, False) for form in lookalikes(name, span, words)]
    if name == "card":
        # The fixed pattern takes two numbers with one space between them for a single long one.
        digits = NOT_DIGITS.sub("", span)
        planted += [(f"{before}{digits} ", digits, after, True), (before, digits, f" {digits}{after}", True)]
    features = [span_features(a + form + b, len(a), len(a) + len(form), kind) for a, form, b, _ in planted]
    return features, [wanted for *_, wanted in planted]


def known_spans(text: str) -> Iterator[tuple[int, str, str, str, str, str]]:
    """Spans of the fixed patterns: kind, text before, span, text after, and both sides of a gap elsewhere."""
    kinds = list(RULES)
    for start, kind, end in base_spans(text):
        gap = text.find(" ", zlib.crc32(text[start:end].encode()) % len(text)) + 1
        yield (
            kinds.index(kind), text[max(0, start - CONTEXT_CHARS) : start], text[start:end], text[end : end + CONTEXT_CHARS],
            text[max(0, gap - CONTEXT_CHARS) : gap], text[max(0, gap - 1) : gap + CONTEXT_CHARS],
        )


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and, by kind, the least probability that redacts a span (over 1: never)."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def find(self, text: str, base: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """Accepted candidates that no base span touches; of overlapping ones the more probable, then earlier, stays."""
        taken = sorted((start, end) for start, _, end in base)
        starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
        # Of the spans that begin before a candidate's end, one touches it if the furthest end lies beyond its start.
        free = [c for c in candidates(text) if not (n := bisect_left(starts, c[2])) or reach[n - 1] <= c[1]]
        if not free:
            return []
        chances = self.trees.chance(np.array([span_features(text, s, e, kind) for kind, s, e in free]))
        kinds, found = list(RULES), []
        for chance, (kind, start, end) in sorted(zip(chances, free), key=lambda x: (-x[0], x[1])):
            # Spans found so far don't overlap, so only the last one that begins before this one's end can touch it.
            at = bisect_left(found, (end,))
            if chance >= self.thresholds[kind] and (not at or found[at - 1][2] <= start):
                found.insert(at, (start, ADDED[kinds[kind]], end))
        return found


def fit_span_model(docs: DataFrame, sample_spans: int = 2_500, precision: float = 0.98) -> SpanModel | None:
    """Learn from about ``sample_spans`` distinct spans of each fixed pattern, drawn from those of all documents.

    All spans of a kind are used if there are no more, and all calibrate the thresholds.  None if no document
    has such a span.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = [span for text in filter(None, rows.column("text").to_pylist()) for span in known_spans(text)]
            yield pa.RecordBatch.from_pylist([dict(zip(KNOWN.names, span)) for span in found], KNOWN)

    spans = stored(docs.select("text").mapInArrow(search, KNOWN_SCHEMA).distinct(), "known-spans")
    sizes = {kind: n for kind, n in spans.groupBy("kind").count().collect()}
    if not sizes:
        return None
    shares = F.create_map(*(F.lit(x) for kind, n in sizes.items() for x in (kind, sample_spans / n)))
    chosen = spans.where(hash_fraction(*map(F.col, KNOWN.names), seed=3) < F.element_at(shares, F.col("kind"))).toArrow().to_pylist()
    return learn(sorted(chosen, key=lambda span: tuple(span.values())), precision)


def learn(spans: list[dict], precision: float, folds: int = 5) -> SpanModel | None:
    """Trees from all known spans, and thresholds from the chances that trees without a span's fold give to its forms."""
    taught = [lessons(**span) for span in spans]
    rows = np.array([row for features, _ in taught for row in features], np.int64).reshape(-1, N_FEATURES)
    wanted = np.array([answer for _, answers in taught for answer in answers], float)
    if not len(rows):
        return None
    owner = np.repeat(np.arange(len(taught)), [len(answers) for _, answers in taught])
    fold = np.random.default_rng(5).permutation(len(taught))[owner] % folds
    chances = np.zeros(len(rows))
    for held in (fold == at for at in range(folds)):
        if held.any() and not held.all():
            chances[held] = BoostedTrees.fit(rows[~held], wanted[~held]).chance(rows[held])
    thresholds = tuple(least_chance(chances[own], wanted[own], precision) for own in (rows[:, 0] == kind for kind in range(len(RULES))))
    return SpanModel(BoostedTrees.fit(rows, wanted), thresholds)


def least_chance(chances: np.ndarray, wanted: np.ndarray, precision: float, least: int = 20) -> float:
    """The probability above which at least ``least`` held-out spans reach ``precision``; 2 if none does.

    It lies just above the next less probable span, which would break the precision.
    """
    order = np.argsort(-chances, kind="stable")
    right = np.cumsum(wanted[order]) / np.arange(1, len(order) + 1)
    ends = np.append(np.diff(chances[order]) != 0, True) if len(order) else np.zeros(0, bool)
    good = np.flatnonzero((right >= precision) & ends & (np.arange(1, len(order) + 1) >= least))
    if not len(good):
        return 2.0
    below = chances[order][good[-1] + 1 :]
    return max(LEAST_CHANCE, float(np.nextafter(below[0], 1))) if len(below) else LEAST_CHANCE


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """All spans of personal data in every whole text.

    Returns doc_id and ``spans``, an array of (start, kind, end) by start, with the fixed patterns' kinds
    and the model's ``*_like`` kinds; ``model`` None finds fixed patterns only.  A null or empty text has no
    spans.  Repeated rows and rows without doc_id are searched like any other; other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = []
            for text in rows.column("text").to_pylist():
                base = base_spans(text) if text else []
                added = model.find(text, base) if model and text else []
                spans = sorted([*base, *added], key=lambda s: s[0]) if added else base
                found.append([{"start": s, "kind": kind, "end": e} for s, kind, e in spans])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id bigint, spans array<struct<start: bigint, kind: string, end: bigint>>")


def redact(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans merge into the first."""
    parts, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])
