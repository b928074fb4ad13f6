"""Text that repeats with a period: stretches such as ``a b c a b c a b c a b c``.

Every repetition has a Lyndon word as its root, under the order of the words or
under its reverse, and that root is the longest Lyndon word that starts where it
does.  So it is enough to know the longest Lyndon word at every place, under both
orders, and to see how far each repeats.  Those words come from the first phase
of Baier's suffix sorting: it takes groups of equal factors from the highest
down, and joins each row of them to the factor on its left.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baitscan.llm.tables import in_small_batches, whole_text

# A repetition has at least so many words, and its root so many times.
LEAST_WORDS = 6
LEAST_TIMES = 4
# Every window of so many words inside such a repetition occurs in it at least twice.
WINDOW = 5

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(ranks: Sequence[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    ``ranks`` are whole numbers from 0 on, without gaps.  The text is a row of
    factors, first of one item each.  A group holds equal factors and ``below``
    leads to the next lower one.  What a factor takes in makes it higher than
    those of its old group, the more the higher.
    """
    size, highest = len(ranks), max(ranks, default=-1)
    group, length, left = list(ranks), [1] * size, list(range(-1, size - 1))
    members: list[list[int]] = [[] for _ in range(highest + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    below, above = list(range(-1, highest)), list(range(1, highest + 2))
    current = highest
    while current >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        for place in members[current]:
            before = left[place]
            if group[place] != current or before >= 0 and group[before] == current:
                continue  # it has moved up, or is not the first of its row
            own, end, copies = length[place], place + length[place], 1
            while end < size and group[end] == current:
                end += own
                copies += 1
            if end < size:
                left[end] = before
            if before >= 0:
                length[before] += copies * own
                grown.setdefault((copies, group[before]), []).append(before)
        for copies, old in sorted(grown, reverse=True):
            new, places = len(members), grown[copies, old]
            members.append(places)
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for place in places:
                group[place] = new
        current = below[current]
    return length


def extent(equal: Callable[[int, int], bool], most: int) -> int:
    """How far two parts agree, up to ``most``; ``equal(a, b)`` compares their places from a up to b."""
    agreed, step = 0, 1
    while agreed < most and equal(agreed, min(agreed + step, most)):
        agreed = min(agreed + step, most)
        step *= 2
    while step > 1 and agreed < most:
        step //= 2
        if equal(agreed, min(agreed + step, most)):
            agreed = min(agreed + step, most)
    return agreed


def runs_of(items: Sequence[Hashable]) -> list[tuple[int, int, int]]:
    """The repetitions in ``items``: start, length and smallest period, in order.

    None could be longer at either side.  They have at least ``LEAST_WORDS``
    items and ``LEAST_TIMES`` times their period; others are left out.
    """
    codes: dict[Hashable, int] = {}
    ranks = [codes.setdefault(item, len(codes)) for item in items]
    size, data, found = len(ranks), np.array(ranks, "<u4").tobytes(), set()

    def part(start: int, end: int) -> bytes:
        return data[4 * start : 4 * end]

    for order in (ranks, [len(codes) - 1 - rank for rank in ranks]):
        reached: dict[int, int] = {}  # where the last repetition of each period ends
        for i, period in enumerate(lyndon_lengths(order)):
            j = i + period
            if j + period > size or ranks[i] != ranks[j] or reached.get(period, 0) >= j + period:
                continue
            ahead = extent(lambda a, b: part(i + a, i + b) == part(j + a, j + b), size - j)
            if ahead < period:
                continue
            behind = extent(lambda a, b: part(i - b, i - a) == part(j - b, j - a), i)
            reached[period] = j + ahead
            length = behind + period + ahead
            if length >= max(LEAST_WORDS, LEAST_TIMES * period):
                found.add((i - behind, length, period))
    return sorted(found)


def repeated_stretches(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Where windows of ``WINDOW`` words stand that occur twice or more, joined where they touch.

    No repetition reaches beyond such a stretch, and most texts have none.
    """
    if len(words) < LEAST_WORDS:
        return
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = (windows ^ windows >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + len(windows)]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(again):
        starts = np.flatnonzero(np.isin(windows, again))
        breaks = np.flatnonzero(np.diff(starts) > 1) + 1
        for stretch in np.split(starts, breaks):
            yield int(stretch[0]), int(stretch[-1]) + WINDOW


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The repetitions of a text's words: start, length and period."""
    return [(first + start, length, period) for first, end in repeated_stretches(words) for start, length, period in runs_of(words[first:end])]


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stand in no repetition after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def collapse_repetitions(documents: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed of every row of ``documents``.

    Words are what ASCII white space separates.  ``runs`` lists the repetitions
    by start and period, counted in words from 0; ``collapsed`` is the text with
    each repetition cut to its first period, its words joined by one space.  A
    null or empty text, or one of white space only, has no runs and an empty
    ``collapsed``.  Null ids and repeated rows stay as they are; only the columns
    doc_id and text are read.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column("text"):
                words = text.as_py().encode().split()
                runs = text_runs(words)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(without_repetitions(words, runs)))
            columns = [batch.column("doc_id"), pa.array(found, pa.list_(RUN)), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    whole = in_small_batches(documents).select("doc_id", whole_text("text").alias("text"))
    return whole.mapInArrow(collapse, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document how many repetitions it has, its longest one, and hashes to compare results by.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousandth of a
    period) describe the longest repetition, of equal ones the first and then the
    one with the smaller period; they are null where there is none.
    """
    found = collapse_repetitions(documents)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
