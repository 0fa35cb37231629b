"""Near-duplicate passages across documents, found with compact windows.

A text is the sequence of its shingles, hashed by a few functions. Under one
function, all stretches of the text with their smallest hash at the same place
form a compact window (left, centre, right); the Cartesian tree of the hashes
lists the windows that hold a stretch of the wanted length. Stretches of two
documents that share most shingles have the same smallest hash under most of
the functions, so equal hashes of windows give candidates. A pair of documents
that agrees under enough functions is compared shingle by shingle over the
stretches that the windows name, and what is returned passed that comparison.

Every window is linked to the first one with its hash, never to all others, so
the work grows with the text and not with the square of a passage's copies.
Where more than two windows share a hash, as around a stock phrase, the first
may come from another context. The text around those is therefore linked again by
single shingles and by long runs of them. Of ``NEIGHBOURS`` that follow each other,
the one with the smallest hash is taken, so a copy has the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.documents import same_document, whole_rows
from tillstar.llm.hashing import permuted, shingle_hashes, words

#: Documents whose windows are linked with each other before they are sent on.
BATCH_DOCS = 2000
#: Of so many shingles or runs in a row, one at least links the text around common windows.
NEIGHBOURS = 8
WINDOW = "doc_id long, version int, centre int, before int, after int"
LINKED = f"key long, {WINDOW}, source struct<{WINDOW}>, copies int"


def compact_windows(values: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(left, centre, right) of all windows of ``least`` values or more; right is exclusive."""
    todo = [(0, len(values), None)]
    while todo:
        left, right, above = todo.pop()
        if right - left < least:
            continue
        part = values[left:right]
        centres = [left + int(part.argmin())]
        smallest = values[centres[0]]
        if smallest == above:  # repeated hashes: all at once, as periodic text has many
            centres = (left + np.flatnonzero(part == smallest)).tolist()
        for centre in centres:
            if right - left >= least:
                yield left, centre, right
            todo.append((left, centre, None))
            left = centre + 1
        todo.append((left, right, smallest))


def smallest_neighbours(hashes: np.ndarray) -> np.ndarray:
    """Places that hold the smallest of some ``NEIGHBOURS`` hashes in a row."""
    if len(hashes) <= NEIGHBOURS:
        return np.arange(len(hashes))
    rows = np.lib.stride_tricks.sliding_window_view(permuted(hashes, 2), NEIGHBOURS)
    return np.unique(rows.argmin(axis=1) + np.arange(len(rows)))


def window_rows(docs: DataFrame, min_words: int, shingle_words: int, functions: int) -> DataFrame:
    """One row per compact window: its hash, its place, and the first window of
    the same batch with that hash, if that is another one.

    Windows that already found a partner in their batch take a hash of their
    own, so that a passage in a third of all documents sends only one row per
    batch to the task that collects its hash.
    """
    least = min_words - shingle_words + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, BATCH_DOCS):
                yield windows(whole.slice(begin, BATCH_DOCS))

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[np.ndarray] = []
        for row, text in enumerate(batch.column("text")):
            hashes = shingle_hashes(words(text.as_py()), shingle_words)
            for number in range(functions if len(hashes) >= least else 0):
                values = permuted(hashes, number + 1) >> np.uint64(4) << np.uint64(4) | np.uint64(number)
                part = np.array(list(compact_windows(values, least)), np.int64)
                part = np.column_stack([part, np.full(len(part), row), values[part[:, 1]].view(np.int64)])
                found.append(part)
        return linked(batch, np.concatenate(found) if found else np.empty((0, 5), np.int64))

    return docs.mapInArrow(run, LINKED)


def linked(batch: pa.RecordBatch, rows: np.ndarray) -> pa.RecordBatch:
    """Rows of (left, centre, right, row of the batch, key) with the first of an earlier document.

    ``copies`` adds up to the number of rows with a key; rows that found a source
    here count as three, since other batches may have more of them.
    """
    left, centre, right, row, key = rows.T
    doc = batch.column("doc_id").to_numpy()[row] if len(rows) else row
    version = batch.column("version").to_numpy()[row] if len(rows) else row
    order = np.lexsort((centre, version, doc, key))
    place = [x[order] for x in (doc, version, centre, centre - left, right - centre - 1)]
    key = key[order]
    begins = np.flatnonzero(np.r_[True, np.diff(key) != 0]) if len(key) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[begins, len(key)])
    first = np.repeat(begins, sizes)
    later = place[0] != place[0][first]
    copies = np.where(later, 3, np.where(first == np.arange(len(key)), np.repeat(sizes, sizes), 0))
    spread = permuted((place[0] * 1_000_003 + place[2]).view(np.uint64), 0).view(np.int64)
    spread = spread & ~15 | key & 15  # the last bits name the function
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32())
    names = ("doc_id", "version", "centre", "before", "after")
    source = pa.StructArray.from_arrays(
        [pa.array(x[first], t) for x, t in zip(place, types)], names, mask=pa.array(~later))
    linked_rows = pa.RecordBatch.from_arrays(
        [pa.array(np.where(later, spread, key)), *[pa.array(x, t) for x, t in zip(place, types)],
         source, pa.array(copies, pa.int32())], ["key", *names, "source", "copies"])
    # Neighbours from one text share most of their bytes, which the shuffle compresses away.
    return linked_rows.take(pa.array(np.lexsort((place[2], place[1], place[0]))))


def context_rows(docs: DataFrame, links: DataFrame, least: int, shingle_words: int) -> DataFrame:
    """Rows like those of ``window_rows`` for shingles, and runs of them, in the text
    around windows whose hash more than two have.

    Runs are so long that every stretch of ``least`` shingles holds ``NEIGHBOURS`` of
    them: equal stretches share a run, however common their parts are. A row names
    only the text near it, since the rest of a longer passage has rows of its own.
    """
    length = max(least - NEIGHBOURS + 1, 1)
    around = links.where("copies > 2").groupBy("doc_id", "version").agg(F.collect_set(F.struct(
        (F.col("centre") - F.least("before", F.lit(least - 1))).alias("from"),
        (F.col("centre") + F.least("after", F.lit(least - 1)) + 1).alias("to"))).alias("around"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, BATCH_DOCS):
                batch = whole.slice(begin, BATCH_DOCS)
                found = [np.empty((0, 5), np.int64)]
                for row, (text, ranges) in enumerate(zip(batch.column("text"), batch.column("around"))):
                    hashes = shingle_hashes(words(text.as_py()), shingle_words)
                    inside = np.zeros(len(hashes) + 1, np.int64)
                    np.add.at(inside, ranges.values.field("from").to_numpy(), 1)
                    np.add.at(inside, ranges.values.field("to").to_numpy(), -1)
                    inside = np.cumsum(inside)[:-1] > 0
                    runs = permuted(hashes[:len(hashes) - length + 1], 1)
                    for i in range(1, length):
                        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
                    full = np.convolve(inside, np.ones(length, np.int64), "valid") == length
                    for keys, wanted in ((hashes, inside), (runs, full)):
                        places = smallest_neighbours(keys)
                        places = places[wanted[places]]
                        size = len(places)
                        found.append(np.column_stack([
                            np.maximum(places - least + 1, 0), places,
                            np.minimum(places + least, len(hashes)), np.full(size, row),
                            keys[places].view(np.int64)]))
                yield linked(batch, np.concatenate(found))

    # Cast behind the join, so that the texts are shuffled as for the comparison, and only once.
    return docs.join(around, ["doc_id", "version"]).withColumn(
        "text", F.col("text").cast("binary")).mapInArrow(run, LINKED)


def with_sources(windows: DataFrame) -> DataFrame:
    """``windows`` with the first of their key as source and the number of its rows as copies."""
    same = Window.partitionBy("key")
    place = F.struct("doc_id", "version", "centre", "before", "after")
    first = F.first(place).over(same.orderBy("doc_id", "version", "centre"))
    return windows.withColumn("source", F.coalesce("source", first)).withColumn(
        "copies", F.sum("copies").over(same))


def candidate_pairs(links: DataFrame, min_functions: int, least: int) -> DataFrame:
    """Pairs of a document and an earlier one, with the stretches to compare.

    Pairs whose stretches are shorter than ``least`` shingles can't share a
    passage of the wanted length and are left out.
    """
    before = F.least(F.col("before"), F.col("source.before"))
    after = F.least(F.col("after"), F.col("source.after"))
    return links.where(F.col("doc_id") != F.col("source.doc_id")).groupBy(
        "doc_id", "version", F.col("source.doc_id").alias("source_id"),
        F.col("source.version").alias("source_version")).agg(
            F.min(F.col("centre") - before).alias("start"), F.max(F.col("centre") + after).alias("end"),
            F.min(F.col("source.centre") - before).alias("source_start"),
            F.max(F.col("source.centre") + after).alias("source_end"),
            F.bit_or("functions").alias("functions")).where(
                (F.bit_count("functions") >= min_functions) & (F.col("end") - F.col("start") + 1 >= least)
                & (F.col("source_end") - F.col("source_start") + 1 >= least))


def nearest_shifts(text: np.ndarray, source: np.ndarray, longest: int) -> np.ndarray:
    """How far from places of ``text`` their partners in ``source`` lie, each shift once.

    A place takes the partner that the longest run around it has, of 1, 2, 4, ...
    up to ``longest`` shingles, so that a repeated line does not draw it away.
    """
    levels, size = [(text, source)], 1
    while 2 * size <= min(longest, len(text), len(source)):
        levels.append(tuple(permuted(x[:-size], 1) + x[size:] for x in levels[-1]))
        size *= 2
    numbers = np.arange(len(text))
    shifts, known = np.zeros(len(text), np.int64), np.zeros(len(text), bool)
    for one, two in reversed(levels if len(source) else []):
        order = np.argsort(two, kind="stable")
        at = np.searchsorted(two[order], one)
        at[at == len(two)] = 0
        partner = order[at]
        begin = np.full(len(text), -1)
        begin[:len(one)][two[partner] == one] = np.flatnonzero(two[partner] == one)
        begin = np.maximum.accumulate(begin)
        new = (begin >= 0) & (numbers - begin < size) & ~known
        shifts[new] = partner[begin[new]] - begin[new]
        known |= new
        size //= 2
    values, counts = np.unique(shifts[known], return_counts=True)
    return values[np.argsort(-counts, kind="stable")]


def changed_edge(one: list[bytes], two: list[bytes], i: int, j: int, step: int) -> tuple[int, int]:
    """Words of both texts from ``i`` and ``j`` on that are equal behind one word
    replaced, added or left out, with that word; none if nothing is equal there."""
    best = (0, 0, 0)
    for x, y in ((1, 1), (1, 0), (0, 1)):
        n = 0
        while 0 <= (a := i + step * (x + n)) < len(one) and 0 <= (b := j + step * (y + n)) < len(two) \
                and one[a] == two[b]:
            n += 1
        best = max(best, (n, x + n, y + n) if n else best, key=lambda found: found[0])
    return best[1:]


def shared_part(one: np.ndarray, two: np.ndarray) -> float:
    """Jaccard similarity of two sets of shingles."""
    left, right = np.unique(one), np.unique(two)
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return shared / (len(left) + len(right) - shared)


def matching_spans(one: list[bytes], two: list[bytes], shingle_words: int, least: int,
                   similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """(start, end, source start, source end, similarity) of shared stretches, in shingles.

    Places that have their partner at about the same distance are joined across
    short gaps; a stretch counts if it is long enough and its set of shingles is
    similar enough to that of the stretch it matches. A stretch that is not is
    split at its widest gap and its parts are looked at. One that is too short
    takes in the words beyond a changed word at its edges. Stretches that
    overlap, as they do in periodic text, are joined if the whole is similar too.
    """
    text, source = shingle_hashes(one, shingle_words), shingle_hashes(two, shingle_words)
    slack, done, found = least // 3, np.zeros(len(text), bool), []
    places = np.flatnonzero(np.isin(text, source))
    groups = np.split(places, np.flatnonzero(np.diff(places) > slack) + 1)
    if max(map(len, groups)) < similarity * least:
        return  # no distance can join more places than all of them do
    shifts = nearest_shifts(text, source, least)
    equal, shares = {}, {}
    for shift in shifts.tolist():
        low, high = max(0, -shift), min(len(text), len(source) - shift)
        equal[shift] = low + np.flatnonzero(text[low:high] == source[low + shift:high + shift])
    ordered = np.sort(shifts)
    sums = np.cumsum([0, *(len(equal[shift]) for shift in ordered.tolist())])
    most = sums[np.searchsorted(ordered, shifts + slack, "right")] - sums[np.searchsorted(ordered, shifts - slack)]
    for shift in shifts[most >= similarity * least].tolist():  # the others join too few places
        partner = np.full(len(text), -1)
        near = shifts[np.abs(shifts - shift) <= slack]
        for other in near[np.argsort(-np.abs(near - shift), kind="stable")].tolist():
            partner[equal[other]] = equal[other] + other
        places = np.flatnonzero(partner >= 0)
        todo = np.split(places, np.flatnonzero(np.diff(places) > slack) + 1)
        while todo:
            part = todo.pop()
            if len(part) < similarity * least or done[part].all():
                continue
            a, b = int(part[0]), int(part[-1]) + 1
            c, d = int(partner[part].min()), int(partner[part].max()) + 1
            if b - a < least:
                before = changed_edge(one, two, a - 1, c - 1, -1)
                after = changed_edge(one, two, b + shingle_words - 1, d + shingle_words - 1, 1)
                a, b, c, d = a - before[0], b + after[0], c - before[1], d + after[1]
                if b - a < least:
                    continue
            if (a, b, c, d) not in shares:  # close distances often join the same places
                shares[a, b, c, d] = shared_part(text[a:b], source[c:d])
            share = shares[a, b, c, d]
            if share >= similarity:
                done[a:b] = True
                found.append((a, b, c, d, share))
            elif len(part) > 1:
                gaps = np.diff(part) + np.abs(np.diff(partner[part]) - 1)
                cut = int(gaps.argmax()) + 1
                todo += [part[:cut], part[cut:]]
    last = None
    for a, b, c, d, share in sorted(found, key=lambda span: (span[0], -span[1])):
        if last and b <= last[1]:
            continue
        if last and a < last[1]:
            whole = last[0], b, min(c, last[2]), max(d, last[3])
            joined = shared_part(text[whole[0]:b], source[whole[2]:whole[3]])
            if joined >= similarity:
                last = *whole, joined
                continue
        if last:
            yield last
        last = a, b, c, d, share
    if last:
        yield last


def repeated_passages(docs: DataFrame, min_words: int = 50, shingle_words: int = 5,
                      similarity: float = 0.8, functions: int = 4, min_functions: int = 1) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document has too.

    Returns doc_id, version, start, end (words of the text, end exclusive),
    source_id, source_start, source_end and similarity. "Earlier" is by doc_id,
    so the first document with a passage is never listed for it. Words are
    compared with A-Z in lower case. Since candidates are compared anyway, one of
    up to 16 ``functions`` is enough to make one; ``min_functions`` can ask for
    more, which saves comparisons but misses some passages with changed words.

    Rows with a null doc_id or text are not compared, repeated rows count once,
    and ``version`` (a checksum of the text) tells apart texts under one id.
    """
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), F.col("text").alias("text"))
    windows = window_rows(rows.withColumn("text", F.col("text").cast("binary")),
                          min_words, shingle_words, functions)
    least = min_words - shingle_words + 1
    links = with_sources(windows).where("copies > 2 OR doc_id != source.doc_id").checkpoint()
    context = with_sources(context_rows(rows, links, least, shingle_words))
    both_links = links.withColumn("functions", F.expr("shiftleft(1, cast(key & 15 AS int))")).unionByName(
        context.withColumn("functions", F.lit(2**16 - 1)))  # these are compared in any case
    pairs = candidate_pairs(both_links, min_functions, int(similarity * least))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, tokens = None, []
        for batch in batches:
            found = []
            for value, begin, end in zip(batch["words"], batch["from"].to_pylist(), batch["to"].to_pylist()):
                if value.as_py() != text:  # the join leaves a document's rows together
                    text = value.as_py()
                    tokens = words(text)
                found.append(b" ".join(tokens[begin:end + shingle_words]))
            yield pa.RecordBatch.from_arrays(
                [batch["pair"], batch["side"], batch["from"], pa.array(found, pa.binary())],
                ["pair", "side", "from", "words"])

    sides = pairs.select(F.explode(F.array(*[F.struct(
        F.col(f"{p}{i}").alias("doc_id"), F.col(f"{p}version").alias("version"),
        F.col(f"{p}start").alias("from"), F.col(f"{p}end").alias("to"), F.lit(k).alias("side"),
        F.struct("doc_id", "version", "source_id", "source_version").alias("pair"))
        for k, (p, i) in enumerate((("", "doc_id"), ("source_", "id")))])).alias("s")).select("s.*")
    fetched = sides.join(rows, ["doc_id", "version"]).select(
        "pair", "side", "from", "to", F.col("text").cast("binary").alias("words")).mapInArrow(
            cut, "pair struct<doc_id: long, version: int, source_id: long, source_version: int>, "
                 "side int, from int, words binary")
    both = fetched.groupBy("pair").agg(*[
        F.max(F.when(F.col("side") == k, F.struct("from", "words"))).alias(f"s{k}") for k in (0, 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                one, two = (words(row[f"w{k}"]) for k in (0, 1))
                for a, b, c, d, share in matching_spans(
                        one, two, shingle_words, min_words - shingle_words + 1, similarity):
                    out.append({"doc_id": row["doc_id"], "version": row["version"],
                                "start": row["f0"] + a, "end": row["f0"] + b + shingle_words - 1,
                                "source_id": row["source_id"], "source_start": row["f1"] + c,
                                "source_end": row["f1"] + d + shingle_words - 1, "similarity": share})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()),
                        ("end", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32()),
                        ("source_end", pa.int32()), ("similarity", pa.float64())])
    return both.select(
        "pair.doc_id", "pair.version", "pair.source_id",
        *[F.col(f"s{k}.from").alias(f"f{k}") for k in (0, 1)],
        *[F.col(f"s{k}.words").alias(f"w{k}") for k in (0, 1)]).mapInArrow(
            run, "doc_id long, version int, start int, end int, source_id long, "
                 "source_start int, source_end int, similarity double")


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words; what surrounds them is kept."""
    at = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    kept, end = [], 0
    for a, b in sorted(spans):
        first = at[a][0]
        if first > end:
            kept.append(text[end:first])
        end = max(end, at[b - 1][1])
    return "".join([*kept, text[end:]])


def cut_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without passages that an earlier document has too.

    Takes the options of ``repeated_passages`` and returns the columns of
    ``docs``; n_chars, where there is one, follows the new text. Documents of
    which no word is left are dropped, all others stay.
    """
    spans = repeated_passages(docs, **options).where("doc_id IS NOT NULL").groupBy(
        "doc_id", F.col("version").alias("text_key")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.udf("string", useArrow=True)
    def cut(text: str | None, found: list | None) -> str | None:
        return without_spans(text, [(x["start"], x["end"]) for x in found]) if found else text

    joined = whole_rows(docs).join(spans, same_document(F.hash("document.text")), "left")
    changed = joined.select(F.col("document").withField("text", cut("document.text", "spans")).alias("document"),
                            F.col("spans").isNotNull().alias("changed"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("changed"), F.length("document.text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("document.n_chars"))
        changed = changed.withColumn("document", F.col("document").withField("n_chars", n_chars))
    return changed.where(~F.col("changed") | F.col("document.text").rlike(r"[^\x20\x09-\x0D]")).select("document.*")
