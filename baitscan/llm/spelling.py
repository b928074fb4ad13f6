"""Spelling variants: words of a corpus that one edit turns into a far commoner word.

The vocabulary is an automaton that accepts its words.  Composed with a
transducer that makes exactly one edit, and with the vocabulary again, it accepts
the pairs of words that one inserted, deleted or replaced character tells apart.
No machine holds that composition.  Such pairs share half of their letters at the
start or at the end, so words with the same half form a partition, whose own
automaton is minimised and composed in one task.  Crowded partitions are halved
again; what is left in the end has one free letter, so its size is bounded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baitscan.llm.tables import in_small_batches, whole_text
from baitscan.session import stored

LETTERS = 6
OCCURRENCES = 5
# How many times commoner than a word its form has to be.
COMMONER = 5
# Letters from A to Z are lower-cased before, others are not.
WORD = re.compile(f"[a-zÀ-ÿ]{{{LETTERS},}}")

COUNTED_AT_ONCE = 1 << 19
# A partition with one free letter holds at most 90 words and, one letter longer, 90 * 90 more.
CROWDED = 10_000

State = tuple[bool, tuple[tuple[str, int], ...]]


def word_counts(documents: DataFrame, least: int = OCCURRENCES) -> DataFrame:
    """word and n: how often each word of at least ``LETTERS`` letters occurs, from ``least`` times on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(WORD.findall(text.as_py().encode().lower().decode()))
                if len(found) >= COUNTED_AT_ONCE:
                    yield counted()
                    found.clear()
        yield counted()

    counts = in_small_batches(documents).select(whole_text("text").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def minimal_acceptor(words: list[str]) -> list[State]:
    """The smallest automaton for ``words``, which are sorted and all different.

    A state is whether a word may end in it, and its arcs: letter and next state.
    The last state is the start.
    """
    states: list[State] = []
    known: dict[State, int] = {}
    path: list[tuple[bool, list]] = [(False, [])]  # the unfinished states along the last word
    last = ""

    def finish(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in known or not path:
                known[state] = len(states)
                states.append(state)
            if path:
                path[-1][1].append((last[len(path) - 1], known[state]))

    for word in words:
        finish(len(commonprefix([word, last])) + 1)
        path += [(False, []) for _ in range(len(word) + 1 - len(path))]
        path[-1] = (True, path[-1][1])
        last = word
    finish(0)
    return states


def spelled(path: tuple | None) -> str:
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def one_edit_pairs(words: list[str], first: int, last: int) -> Iterator[tuple[str, str]]:
    """The pairs of ``words`` that one edit tells apart, each once, the longer word first.

    The pairs agree on at least ``first`` and on fewer than ``last`` letters before
    they differ.  The transducer copies letters until it makes its edit, and copies
    them again afterwards, so both words lead to the same state before the edit.
    """
    states = minimal_acceptor(words)

    def endings(one: int, other: int, but: str = "") -> Iterator[str]:
        """What leads from both states to the end of a word and does not start with the letter ``but``."""
        todo: list[tuple[int, int, tuple | None]] = [(one, other, None)]
        while todo:
            one, other, path = todo.pop()
            (final, arcs), (other_final, other_arcs) = states[one], states[other]
            if final and other_final:
                yield spelled(path)
            after = dict(other_arcs)
            todo += [(state, after[letter], (path, letter)) for letter, state in arcs if letter in after and (path or letter != but)]

    todo: list[tuple[int, int, tuple | None]] = [(len(states) - 1, 0, None)]
    while todo:
        state, depth, path = todo.pop()
        arcs = states[state][1]
        if depth >= first:
            start = spelled(path)
            for i, (letter, after) in enumerate(arcs):
                for end in endings(after, state, letter):
                    yield start + letter + end, start + end
                for other, other_after in arcs[:i]:
                    for end in endings(after, other_after):
                        yield start + letter + end, start + other + end
        if depth + 1 < last:
            todo += [(after, depth + 1, (path, letter)) for letter, after in arcs]


def halved(members: DataFrame) -> DataFrame:
    """The two partitions of each member, with half of the letters that were free fixed at either end.

    A partition is for pairs whose shorter word has ``short`` letters, ``head`` of
    them fixed at the start and ``tail`` at the end, and which first differ before
    the letter ``last``.
    """
    half = F.floor((F.col("short") - F.col("head") - F.col("tail")) / 2).cast("int")
    sides = F.array(
        F.struct((F.col("head") + half).alias("head"), F.col("tail"), F.col("last")),
        F.struct(F.col("head"), (F.col("tail") + half).alias("tail"), (F.col("head") + half).alias("last")),
    )
    place = F.struct("short", "head", "tail", "last", F.left("word", F.col("head")), F.right("word", F.col("tail")))
    split = members.select("word", "n", "short", F.inline(sides))
    return split.withColumn("partition", F.sha2(F.to_json(place), 256))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near and best (n, as a negative number, and near) of the words that one edit turns into others.

    ``vocabulary`` has word and n; of the near words the commonest is the best, of
    equally common ones the first in code-point order.
    """

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("partition", "word", "n", "short", "head", "last"))))
        found: list[tuple[str, int, int, str]] = []

        def batch_of() -> pa.RecordBatch:
            columns = zip(*found) if found else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "order", "near"])

        for _, members in groupby(rows, key=lambda row: row[0]):
            members = list(members)
            times, (short, first, last) = {row[1]: row[2] for row in members}, members[0][3:]
            near: Counter = Counter()
            best: dict[str, tuple[int, str]] = {}
            for longer, shorter in one_edit_pairs(sorted(times), first, last):
                if len(shorter) == short:
                    for word, other in ((longer, shorter), (shorter, longer)):
                        near[word] += 1
                        best[word] = min(best.get(word, (0, "")), (-times[other], other))
            found += [(word, n, *best[word]) for word, n in near.items()]
            if len(found) >= 10_000:
                yield batch_of()
                found.clear()
        yield batch_of()

    start = F.explode(F.filter(F.array(F.length("word") - 1, F.length("word")), lambda short: short >= LETTERS)).alias("short")
    members = vocabulary.select("word", "n", start).select("*", F.lit(0).alias("head"), F.lit(0).alias("tail"), (F.col("short") + 1).alias("last"))
    ready = None
    while True:
        members = stored(halved(members), "word_partitions")
        sizes = members.groupBy("partition").agg(F.count("*").alias("size"), F.count_if(F.length("word") == F.col("short")).alias("shorts"))
        sizes = stored(sizes.where("size > 1 AND shorts > 0"), "partition_sizes")
        few = members.join(sizes.where(F.col("size") <= CROWDED), "partition", "left_semi")
        ready = few if ready is None else ready.union(few)
        crowded = sizes.where(F.col("size") > CROWDED)
        if crowded.isEmpty():
            break
        members = members.join(crowded, "partition", "left_semi").drop("partition")
    composed = (
        ready.repartition("partition")
        .sortWithinPartitions("partition")
        .select("partition", "word", "n", "short", "head", "last")
        .mapInArrow(compose, "word string, n_near long, order long, near string")
    )
    return composed.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("order", "near")).alias("best"))


def with_roots(forms: DataFrame) -> DataFrame:
    """word and root of every row of ``forms``, which has word and form.

    A root is where a word's form, the form of that one and so on lead to.  Every
    round doubles the steps taken, and each step leads to a far commoner word, so
    a few rounds are enough.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word_roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
    return roots.select("word", "root")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The words of the column ``text``, and for each the word it is most likely a variant of.

    Words are runs of Latin letters (up to U+00FF) of at least ``LETTERS`` letters
    that occur ``OCCURRENCES`` times or more, with A to Z lower-cased.  Returns
    word, form (the commonest word that one edit away, where it is ``COMMONER``
    times as common or more), root (the form of the form, and so on; the word
    itself without a form), n, n_near (how many words are one edit away) and
    form_n.  Null and empty texts have no words; repeated rows count each time.
    """
    vocabulary = stored(word_counts(documents), "vocabulary")
    near = near_words(vocabulary)
    is_form = -F.col("best.order") >= COMMONER * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n"),
    )
    judged = stored(judged, "word_forms")
    roots = with_roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
