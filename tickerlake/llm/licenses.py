"""License notices in documents, found by conditional compression.

A passage that repeats a license's wording compresses much better when a compressor
already knows that wording. Each candidate passage is compressed with every template as
a raw dictionary; the templates that save anything are confirmed, or not, by the exact
differences in wording.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .decontamination import passage_distance

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

# Usual wordings of license notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "GPL-2.0": [
        "This program is licensed under the GNU General Public License, version 2.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "LicenseRef-all-rights-reserved": ["All rights reserved."],
}
# Licenses that are another one with a clause more, which follows within so many bytes.
LONGER = {("BSD-2-Clause", "BSD-3-Clause"): 1500}
# Every template holds one of these words.
CUES = re.compile(rb"licen[cs]|permission|redistribut|rights reserved|public domain", re.IGNORECASE)
# Words that tell licenses apart: a notice has just those of its template.
NAMES = frozenset("""apache mit gnu gpl lgpl agpl affero lesser mozilla bsd cc cc0 sa nc nd sharealike noncommercial
    noderivatives""".split())


def _bare_size(text: bytes, known: zstandard.ZstdCompressionDict | None) -> int:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress(text))


class NoticeFinder:
    """Finds the notices of ``templates`` in a text."""

    def __init__(self, templates: Mapping[str, list[str]], similarity: float):
        self.similarity = similarity
        self.templates = [(name, [w.lower() for w in WORD.findall(t.encode())], zstandard.ZstdCompressionDict(
            t.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, texts in templates.items() for t in texts]
        self.reach = 3 * max((len(t.encode()) for texts in templates.values() for t in texts), default=0) // 2
        self.judged = lru_cache(1 << 14)(self._notices)

    def _notices(self, passage: bytes) -> list[tuple[int, int, str, int, float, list[str], list[str]]]:
        """(start, end, license, saved bytes, similarity, missing, added) of each notice in a
        passage; of overlapping ones the longest."""
        alone = _bare_size(passage, None)
        saved = sorted(((alone - _bare_size(passage, known), -i) for i, (_, _, known) in enumerate(self.templates)),
                       reverse=True)
        spans = list(WORD.finditer(passage))
        found = []
        words = [m[0].lower() for m in spans]
        for saving, i in saved:
            if saving <= 0:
                break
            name, wanted, _ = self.templates[-i]
            rest = [(0, len(words))]
            while rest:
                first, last = rest.pop()
                edits, end = passage_distance(wanted, words[first:last])
                if not end or 1 - edits / len(wanted) < self.similarity:
                    continue
                end += first
                # The same search backwards from the end finds where the notice begins.
                begin = end - passage_distance(wanted[::-1], words[first:end][::-1])[1]
                # The notice may stand in the passage again.
                rest += [(first, begin), (end, last)]
                part, missing, added = words[begin:end], [], []
                for _, a, b, c, d in (x for x in SequenceMatcher(None, wanted, part, False).get_opcodes() if x[0] != "equal"):
                    missing += [w.decode(errors="replace") for w in wanted[a:b]]
                    added += [w.decode(errors="replace") for w in part[c:d]]
                # "Version 2" is version 2.0.
                if NAMES.isdisjoint(missing + added) and not any(w.isdigit() and w != "0" for w in missing):
                    found.append((spans[begin].start(), spans[end - 1].end(), name, saving, 1 - edits / len(wanted),
                                  missing, added))
        kept: list = []
        for one in sorted(found, key=lambda n: (-round(n[4], 6) * (n[1] - n[0]), n[2])):
            if all(one[1] <= other[0] or one[0] >= other[1] for other in kept):
                kept.append(one)
        return kept

    def find(self, text: bytes) -> list[tuple]:
        """Every notice of a text, in order."""
        found = {}
        for cue in CUES.finditer(text):
            # A notice fills a line, or a few wrapped lines around it.
            line = text.rfind(b"\n", 0, cue.start()) + 1, text.find(b"\n", cue.end())
            around = (max(cue.start() - self.reach, 0), cue.end() + self.reach)
            for begin, end in ((max(line[0], around[0]), min(line[1] if line[1] >= 0 else len(text), around[1])), around):
                notices = [n for n in self.judged(text[begin:end]) if n[0] + begin < cue.end() and n[1] + begin > cue.start()]
                for n in notices:
                    found[(n[0] + begin, n[1] + begin)] = n[2:]
                if notices:
                    break
        kept: list = []
        for span, rest in sorted(found.items(), key=lambda x: (x[0][0], -x[0][1])):
            if kept and span[0] - kept[-1][1] < LONGER.get((kept[-1][2], rest[0]), 0):
                kept[-1] = (*kept[-1][:2], rest[0], *kept[-1][3:])
            elif not kept or span[0] >= kept[-1][1]:
                kept.append((*span, *rest))
        return kept


def license_notices(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                    templates: Mapping[str, list[str]] = NOTICES, similarity: float = 0.8) -> DataFrame:
    """One row per license notice in a document.

    Columns: the identifier, license, start (byte), notice (its text), saved_bytes (by
    which the template shrinks its surroundings), similarity (1 less word edits by the
    template's words, at least ``similarity``), and the words missing and added. Names and
    versions of licenses must match. Case and punctuation do not count. The conditions of
    BSD are one notice, named by whether the clause on endorsement follows. Null and empty
    texts have no notice; repeated rows are searched each on its own; an empty table gives no
    rows; of templates that fit equally well the first by name counts; other columns are ignored.
    """
    templates = dict(templates)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("body")).where("body is not null")
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "license", "notice", "saved_bytes", "similarity", "missing", "added"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(templates, similarity)
        for batch in batches:
            out = []
            for i, body in enumerate(batch.column("body")):
                body = body.as_py()
                for start, end, name, saved, share, missing, added in finder.find(body):
                    out.append((i, start, name, body[start:end].decode(errors="replace"), saved, share, missing, added))
            if out:
                places, *columns = zip(*out)
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.float64(), *[pa.list_(pa.string())] * 2]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(places)), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    return rows.mapInArrow(scan, f"id {kind}, start long, license string, notice string, saved_bytes long, "
                                 "similarity double, missing array<string>, added array<string>") \
        .withColumnRenamed("id", id_column)
