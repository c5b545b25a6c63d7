"""Licence scan: passages compared with licence templates by the Dice coefficient over word bigrams.

Every line and every paragraph of several lines is a passage.  Passages and
templates are normalised alike: lower case, words of letters and digits only.
The coefficient is twice the number of shared distinct bigrams over the sum of
both numbers.  Two exact bounds spare most comparisons: a passage of more or fewer
bigrams than a template allows cannot reach the threshold, and neither can one
without any of the template's key words.  Statements inside longer lines or blocks
are found by windows of a template's length, laid over the whole text wherever one
of its key words stands.  Everything runs in built-in functions.

Notices that only reserve rights ("All rights reserved.") are left out on purpose:
they grant no licence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public licence notices and key paragraphs by SPDX identifier.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ),
}


#: Words too common elsewhere to tell a licence by.
COMMON_WORDS = frozenset("a and any as by for in is of or the this to under with you".split())


def bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template, normalised as passages are."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def key_words(pairs: list[str], least_shared: int) -> set[str]:
    """Words of which every passage that shares ``least_shared`` of the bigrams has at least one.

    Long words are taken first and common ones last, until too few bigrams are free of them.
    """
    chosen: set[str] = set()
    for word in sorted({word for pair in pairs for word in pair.split()}, key=lambda w: (w in COMMON_WORDS, -len(w), w)):
        if sum(chosen.isdisjoint(pair.split()) for pair in pairs) < least_shared:
            break
        chosen.add(word)
    return chosen


def scan_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Passages of whole texts that match a licence: doc_id, passage, license, dice, text.

    ``passage`` numbers the lines from 0; paragraphs of several lines follow after the last line.  Of several
    templates the best match stays, of equal ones the first by name.  Null and empty texts have no passage.
    Repeated rows are scanned like any other, and so are rows without doc_id; other columns are ignored.
    """
    known = [(name, bigrams(text)) for name, texts in sorted(templates.items()) for text in texts]
    known = [(name, pairs) for name, pairs in known if pairs]
    if not known:
        return docs.limit(0).selectExpr("doc_id", "0 as passage", "'' as license", "0d as dice", "text")
    ratio = threshold / (2 - threshold)
    keys = sorted(set().union(*(key_words(pairs, math.ceil(ratio * len(pairs))) for _, pairs in known)))
    shortest = math.ceil(ratio * min(len(pairs) for _, pairs in known))
    longest = math.floor(max(len(pairs) for _, pairs in known) / ratio)

    def with_words(passage: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " "))
        return F.struct(passage.alias("text"), F.split(plain, " ").alias("words"))

    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda p: p.contains("\n"))
    passages = F.transform(F.concat(F.split("text", "\n"), paragraphs), with_words)
    # Most documents name no key word at all; these are found without splitting the text.
    lowered = docs.select("doc_id", "text", F.explode(F.array(F.lower("text"))).alias("lowered"))
    named = lowered.where(reduce(or_, (F.col("lowered").contains(key) for key in keys)))
    hopeful = named.select("doc_id", F.posexplode(passages).alias("passage", "found")).where(
        F.arrays_overlap("found.words", F.array(*map(F.lit, keys)))
    )
    words = F.col("found.words")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    measured = hopeful.select("doc_id", "passage", "found.text", F.array_compact(F.array_distinct(pairs)).alias("pairs")).where(
        F.size("pairs").between(shortest, longest)
    )

    def dice(name: str, template: list[str]) -> Column:
        size = F.size("pairs")
        shared = F.size(F.array_intersect("pairs", F.array(*map(F.lit, template))))
        value = F.when(size.between(math.ceil(ratio * len(template)), math.floor(len(template) / ratio)), 2.0 * shared / (size + len(template)))
        return F.struct(F.coalesce(value, F.lit(0.0)).alias("dice"), F.lit(name).alias("license"))

    scores = F.array(*(dice(name, template) for name, template in known))
    best = F.reduce(scores, F.struct(F.lit(0.0).alias("dice"), F.lit("").alias("license")), lambda top, s: F.when(s.dice > top.dice, s).otherwise(top))
    found = measured.withColumn("best", best).where(F.col("best.dice") >= threshold)
    return found.select("doc_id", "passage", "best.license", "best.dice", "text")


def scan_inner_statements(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Licence statements inside longer lines or blocks, across line ends and comment signs.

    Same columns as ``scan_licenses``: ``passage`` is -1 minus the number of the line where the statement starts,
    ``text`` holds its normalised words.  Of overlapping statements the best stays, then the longest.  One that is
    a whole line is left to ``scan_licenses``; one that is a whole paragraph may be in both results.
    """
    ratio = threshold / (2 - threshold)
    known = [(name, re.findall(r"[^\W_]+", text.lower()), bigrams(text)) for name, texts in sorted(templates.items()) for text in texts]
    known = [(name, words, pairs) for name, words, pairs in known if pairs]
    if not known:
        return docs.limit(0).selectExpr("doc_id", "0 as passage", "'' as license", "0d as dice", "text")
    # Where a key word stands in which template.
    spots: dict[str, list[Column]] = {}
    for at, (_, words, pairs) in enumerate(known):
        keys = key_words(pairs, math.ceil(ratio * len(pairs)))
        for offset, word in enumerate(words):
            if word in keys:
                spots.setdefault(word, []).append(F.struct(F.lit(at).alias("template"), F.lit(offset).alias("offset")))
    spots_of = F.create_map(*(part for word, places in spots.items() for part in (F.lit(word), F.array(*places))))
    sizes = F.array(*(F.lit(len(words)) for _, words, _ in known))
    names, pairs_of = F.array(*(F.lit(name) for name, *_ in known)), F.array(*(F.array(*map(F.lit, pairs)) for *_, pairs in known))

    def line_words(line: Column, number: Column) -> Column:
        found = F.filter(F.split(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")
        return F.transform(found, lambda w: F.struct(w.alias("word"), number.alias("line")))

    def starts(word: Column, at: Column) -> Column:
        places = F.when(word.word.isin(*spots), F.element_at(spots_of, word.word))
        # A window is one number, its start and template; equal numbers are found by hashing, equal structs pair by pair.
        return F.transform(places, lambda p: F.greatest(at - p.offset, F.lit(0)).cast("bigint") * len(known) + p.template)

    named = docs.where(reduce(or_, (F.lower("text").contains(word) for word in spots)))
    placed = named.select("doc_id", F.explode(F.array(F.flatten(F.transform(F.split("text", "\n"), line_words)))).alias("words"))
    windows = F.array_distinct(F.flatten(F.filter(F.transform("words", starts), lambda found: found.isNotNull())))
    placed = placed.select("doc_id", "words", F.explode(F.array(windows)).alias("windows"))

    def measured(window: Column) -> Column:
        start, template_at = F.floor(window / len(known)).cast("int"), (window % len(known)).cast("int")
        size = F.get(sizes, template_at)
        own = F.transform(F.slice("words", start + 1, size), lambda w: w.word)
        pairs = F.array_distinct(F.zip_with(F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0))), F.slice(own, 2, F.size(own)), lambda a, b: F.concat(a, F.lit(" "), b)))
        template = F.get(pairs_of, template_at)
        dice = F.transform(F.array(pairs), lambda p: 2.0 * F.size(F.array_intersect(p, template)) / (F.size(p) + F.size(template)))[0]
        end = F.least(start + size, F.size("words"))
        return F.struct(start.alias("start"), end.alias("end"), dice.alias("dice"), F.get(names, template_at).alias("license"))

    def keep_best(kept: Column, new: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        better = F.struct(new.dice, new.end - new.start) > F.struct(last.dice, last.end - last.start)
        replaced = F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new))
        return F.when((F.size(kept) == 0) | (last.end <= new.start), F.concat(kept, F.array(new))).when(better, replaced).otherwise(kept)

    found = F.array_sort(F.filter(F.transform("windows", measured), lambda m: m.dice >= threshold))
    none = F.array().cast("array<struct<start: int, end: int, dice: double, license: string>>")
    best = placed.select("doc_id", "words", found.alias("found")).where(F.size("found") > 0)
    best = best.select("doc_id", "words", F.explode(F.reduce("found", none, keep_best)).alias("best"))
    line = lambda at: F.get(F.col("words"), at).line
    first, last = line(F.col("best.start")), line(F.col("best.end") - 1)
    whole_line = (first == last) & ~line(F.col("best.start") - 1).eqNullSafe(first) & ~line(F.col("best.end")).eqNullSafe(last)
    text = F.array_join(F.transform(F.slice("words", F.col("best.start") + 1, F.col("best.end") - F.col("best.start")), lambda w: w.word), " ")
    return best.where(~whole_line).select("doc_id", (-1 - first).alias("passage"), "best.license", "best.dice", text.alias("text"))
