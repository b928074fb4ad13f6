"""Finding license notices by conditional compression.

A block of text that repeats a license notice needs far fewer bytes once the
compressor knows the notice.  Blocks around telling words are compressed with
each notice as dictionary, the notices that save most are ranked first, and a
word-by-word comparison decides, so that versions and variants stay apart.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.llm.tables import in_small_batches, table

# Public license notices: SPDX identifier, the versions it can have, and the wording.
# In identifier and wording, {} stands for the version.
GPL, LGPL, AGPL = ("1", "2", "3"), ("2", "2.1", "3"), ("1", "3")
CC = ("1.0", "2.0", "2.5", "3.0", "4.0")
GNU = (("GPL", GPL, "General"), ("LGPL", LGPL, "Lesser General"), ("LGPL", LGPL, "Library General"), ("AGPL", AGPL, "Affero General"))
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
WORDINGS = (
    ("Apache-{}", ("1.0", "1.1", "2.0"), "Licensed under the Apache License, Version {}."),
    ("Apache-{}", ("1.0", "1.1", "2.0"), "Licensed under the Apache License {}."),
    (
        "Apache-{}",
        ("2.0",),
        'Licensed under the Apache License, Version {} (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", (), "Released under the MIT License."),
    ("MIT", (), "Licensed under the MIT License."),
    ("MIT", (), "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        (),
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        (),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        (),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
    ),
    ("BSD-2-Clause", (), "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", (), "Licensed under the BSD 3-Clause License."),
    (
        "MPL-{}",
        ("1.0", "1.1", "2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/",
    ),
    ("Unlicense", (), "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", (), "Licensed under CC0 1.0."),
)


def all_notices() -> list[tuple[str, tuple[str, ...], str]]:
    notices = list(WORDINGS)
    for name, versions, title in GNU:
        notices += [
            (f"{name}-{{}}", versions, f"Licensed under the GNU {title} Public License, version {{}}."),
            (
                f"{name}-{{}}-or-later",
                versions,
                f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License "
                "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.",
            ),
        ]
    for code, title in CREATIVE_COMMONS.items():
        notices += [
            (f"CC-{code}-{{}}", CC, f"Licensed under CC {code} {{}}."),
            (f"CC-{code}-{{}}", CC, f"Licensed under a Creative Commons {title} {{}} International License."),
        ]
    names = {name: versions for name, versions, _ in notices}
    tags = {name.format(dotted(version)) for name, versions in names.items() for version in versions or ("",)}
    tags |= {f"{name}-only" for name in tags if re.fullmatch(r"[AL]?GPL-[\d.]+", name)}
    return notices + [(tag, (), f"SPDX-License-Identifier: {tag}") for tag in sorted(tags)]


def dotted(version: str) -> str:
    """The version as identifiers write it."""
    return version if "." in version else f"{version}.0"


# Every notice has one of these words near its start.
TELLING = r"(?i)licen[sc]ed|released\s+under|permission\s+(?:is|to)\s|redistribution\s+and\s+use|free\s+software|source\s+code\s+form|unencumbered|spdx-license-identifier"
# Words that tell licenses apart: none may be missing or added.
NAMING = frozenset(
    "apache mit isc bsd 2-clause 3-clause gnu mozilla creative commons cc cc0 noncommercial sharealike noderivatives spdx-license-identifier".split()
) | {title.lower() for _, _, title in GNU} | {word.lower() for pair in CREATIVE_COMMONS.items() for word in pair}

LEVEL = 19
# The least share of a notice's own compressed size that it has to save.
MIN_SAVED = 0.3
# The share of a notice's words that may be missing, and of other words that may stand between.
MAX_DIFFERENT = 0.1
# Characters before a telling word, and spare ones after a notice's length, that belong to a block.
LEAD = 60
SLACK = 1.25

# The two words of such a name count as one.
WORD = re.compile(r"(?i:lesser|library|affero)\s+(?i:general)|\w+(?:[.'-]\w+)*")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*)")
FOUND = "license string, start long, end long, saved double, missing array<string>, added array<string>"


def words_of(text: str) -> tuple[list[str], list[re.Match]]:
    """The words to compare, with every version as ``{}``, and where they stand."""
    places = list(WORD.finditer(text))
    words = [" ".join(place[0].lower().split()) for place in places]
    return ["{}" if VERSION.fullmatch(word) else word for word in words], places


@lru_cache(maxsize=1)
def prepared_notices() -> list[tuple]:
    """Per notice: id, versions, length, words, a compressor that knows it, and its own compressed size."""
    plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    prepared = []
    for name, versions, notice in all_notices():
        notice = notice.format(*versions[-1:])
        dictionary = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        knowing = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
        prepared.append((name, versions, len(notice), words_of(notice)[0], knowing, len(plain.compress(notice.encode())) - len(plain.compress(b""))))
    return prepared


def wording(notice: list[str], block: list[str]) -> tuple[dict[int, int], list[str], list[str]] | None:
    """Which words of ``block`` are those of ``notice``, by their places, its missing words and the added ones.

    None if more than a tenth of its words differ, or a version or a name does.
    """
    if not (NAMING | {"{}"}).intersection(notice) <= set(block):
        return None
    spare = round(MAX_DIFFERENT * len(notice))
    matcher = difflib.SequenceMatcher(None, notice, block, autojunk=False)
    longest = matcher.find_longest_match()
    if not longest.size:
        return None
    base = max(0, longest.b - longest.a - spare)
    near = block[base : longest.b - longest.a + len(notice) + spare]
    matched = {m.a + i: m.b + i for m in difflib.SequenceMatcher(None, notice, near, autojunk=False).get_matching_blocks() for i in range(m.size)}
    used = set(matched.values())
    missing = [word for i, word in enumerate(notice) if i not in matched]
    added = [near[i] for i in range(min(used), max(used)) if i not in used]
    if max(len(missing), len(added)) > spare or not NAMING.isdisjoint(missing + added) or "{}" in missing:
        return None
    return {i: base + at for i, at in matched.items()}, missing, added


def find_licenses(text: str) -> list[dict]:
    """The license notices in a text, in order and without overlap.

    ``start`` and ``end`` are character positions, ``saved`` is the share of the
    notice's compressed size that knowing it saved, ``missing`` and ``added`` are
    the differences in wording.  All notices that save enough are compared word by
    word; the one with the fewest differences, and then the longest, is found.
    """
    plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    found, done = [], 0
    for telling in re.finditer(TELLING, text):
        if telling.start() < done:
            continue
        start = max(done, telling.start() - LEAD)
        sizes: dict[int, int] = {}
        ranked = []
        for name, versions, length, words, knowing, own in prepared_notices():
            end = telling.start() + int(SLACK * length) + LEAD
            block = text[start:end].encode()
            if end not in sizes:
                sizes[end] = len(plain.compress(block))
            ranked.append(((sizes[end] - len(knowing.compress(block))) / own, end, name, versions, words))
        ranked.sort(key=lambda one: one[0], reverse=True)
        confirmed = []
        for saved, end, name, versions, words in ranked:
            if saved < MIN_SAVED:
                break
            block, places = words_of(text[start:end])
            match = wording(words, block)
            if not match:
                continue
            at, missing, added = match
            if versions:
                version = VERSION.fullmatch(places[at[words.index("{}")]][0].lower())[1]
                if version not in versions and version.removesuffix(".0") not in versions:
                    continue
                name = name.format(dotted(version))
            first, last = places[min(at.values())], places[max(at.values())]
            confirmed.append(((len(missing) + len(added)) / len(words), -len(words), start + first.start(), start + last.end(), saved, name, missing, added))
        if confirmed:
            _, _, begin, done, saved, name, missing, added = min(confirmed)
            found.append({"license": name, "start": begin, "end": done, "saved": saved, "missing": missing, "added": added})
    return found


def license_notices(documents: DataFrame) -> DataFrame:
    """One row per notice found: doc_id, license, start, end, saved, missing, added.

    Documents without a notice, also those whose text is null or empty, have no
    row.  A row without doc_id and repeated rows are scanned like any other.
    Uses only the columns doc_id and text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": doc_id, **notice} for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))) for notice in find_licenses(text)]
            strings = pa.list_(pa.string())
            types = [batch.schema.field("doc_id").type, pa.string(), pa.int64(), pa.int64(), pa.float64(), strings, strings]
            names = ["doc_id", *(field.split()[0] for field in FOUND.split(", "))]
            yield pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kind) for name, kind in zip(names, types)], names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return in_small_batches(documents).select("doc_id", "text").where(F.col("text").rlike(TELLING)).mapInArrow(scan, f"doc_id {id_type}, {FOUND}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of all documents."""
    return license_notices(table(spark, data_dir, "documents", "doc_id", "text"))
