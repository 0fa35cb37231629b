"""License notices in documents, found by how well known wordings compress them.

A line that speaks of a license is compressed on its own and once with each
known wording as a Zstandard dictionary. The wording that saves most is the
likely source; it is confirmed only if all its words occur in the text in the
same order, and the words that the text has besides are listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wordings by license identifier: names as they are cited, and openings of the full notices.
WORDINGS = (
    ("MIT", "the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
)
SUSPECT = r"(?i)licen[sc]e|copyright|permission is hereby|redistribution and use"
WORD = re.compile(r"\w[\w.+-]*\w|\w")


class Wording:
    """A known wording with its words and a compressor that knows it."""

    def __init__(self, license_id: str, text: str) -> None:
        self.license, self.words = license_id, WORD.findall(text.lower())
        known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)

    def differences(self, words: list[str]) -> tuple[list[str], list[str]]:
        """Words of the wording that the text lacks, and words that it adds."""
        missing, added = [], []
        for kind, a, b, c, d in SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes():
            if kind != "equal":
                missing += self.words[a:b]
                added += words[c:d]
        return missing, added


def block_notice(block: str, known: list[Wording]) -> tuple[str | None, float, list[str]]:
    """(license or None, share of bytes saved, added words) of the best wording.

    Wordings are tried by the bytes they save, which may be none for a short name;
    the first that is complete wins.
    """
    data, words = block.encode(), WORD.findall(block.lower())
    alone = len(zstandard.ZstdCompressor(level=19, write_content_size=False).compress(data))
    ranked = sorted(((1 - len(w.packer.compress(data)) / alone, i) for i, w in enumerate(known)),
                    key=lambda x: (-x[0], x[1]))
    for saved, i in ranked:
        if set(known[i].words) <= set(words):
            missing, added = known[i].differences(words)
            if not missing:
                return known[i].license, max(0.0, saved), added
    return None, max(0.0, ranked[0][0]) if ranked else 0.0, []


def unnamed_starts(wordings: tuple[tuple[str, str], ...]) -> str:
    """A pattern for the first words of wordings that no suspect line need have."""
    first = {WORD.findall(text.lower())[0] for _, text in wordings if not re.search(SUSPECT, text)}
    return "|".join([SUSPECT, *(rf"\b{re.escape(word)}\b" for word in sorted(first))])


def growing_blocks(lines: list[str], suspect: list[bool], begin: int, end: int, longest: int) -> Iterator[str]:
    """Blocks from line ``begin`` on, each read on to one more suspect line than the last.

    Notices are often wrapped, so lines are added up to the end of a sentence or
    the length of the longest wording.
    """
    block = "\n".join(lines[begin:end])
    while True:
        wrapped = not re.search(r"[.!?]\s*$", block) and end < len(lines) and len(block.split()) < longest
        if not wrapped or suspect[end]:
            yield block
        if not wrapped:
            return
        block, end = f"{block}\n{lines[end]}", end + 1


def text_notices(text: str, known: list[Wording], starts: str) -> Iterator[tuple]:
    """(start, block, license, saved, added words) for the lines that may name a license.

    The shortest block with a complete wording counts, from the line itself or,
    failing that, from the one before it, on which a wrapped name may begin.
    """
    found = [(m.start(), m.group()) for m in re.finditer(r"[^\n]+", text)]
    lines = [line for _, line in found]
    suspect = [bool(re.search(SUSPECT, line)) for line in lines]
    longest, seen = max((len(w.words) for w in known), default=0), set()
    for i, line in enumerate(lines):
        if not suspect[i] and not re.search(starts, line):
            continue
        before = [i - 1] if i and not re.search(r"[.!?]\s*$", lines[i - 1]) else []
        tried = ((found[begin][0], block, *block_notice(block, known)) for begin in (i, *before)
                 for block in growing_blocks(lines, suspect, begin, i + 1, longest))
        first = next(tried)
        notice = first if first[2] else next((x for x in tried if x[2]), first)
        if (notice[2] or suspect[i]) and notice[0] not in seen:
            seen.add(notice[0])
            yield notice


def license_notices(docs: DataFrame, wordings: tuple[tuple[str, str], ...] = WORDINGS) -> DataFrame:
    """doc_id, start, block, license, saved and added_words per suspect block.

    ``license`` is null where no wording is complete. Documents without such a
    block, null and empty texts among them, give no row; repeated rows give
    theirs again.
    """
    starts = unnamed_starts(wordings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Wording(*w) for w in wordings]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                for start, block, found, saved, added in text_notices(text.as_py(), known, starts):
                    rows.append({"doc_id": doc.as_py(), "start": start, "block": block, "license": found,
                                 "saved": saved, "added_words": added})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("block", pa.string()),
                        ("license", pa.string()), ("saved", pa.float64()), ("added_words", pa.list_(pa.string()))])
    return docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(starts)).mapInArrow(
        run, "doc_id long, start int, block string, license string, saved double, added_words array<string>")
