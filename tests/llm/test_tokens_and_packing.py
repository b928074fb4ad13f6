"""Token counts against the tokenizer libraries, and packing as an exact round trip."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from baitscan.llm.packing import END_OF_DOCUMENT, fullest_bin, pack_documents, packing_plan
from baitscan.llm.tokens import PIECE_CHARS, count_tokens, load_encoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")

# Made up for the tests: white space, marks, scripts and special strings in odd places.
TEXTS = [
    "", " ", "Plain words, twice.  Two blanks\n\n\tand a tab ", "x<|endoftext|>y <|endoftext|>", "naïve Straße 東京 ​  é́ 👩‍👩‍👧",
    "it's we'll 123abc !!??", "word " * (PIECE_CHARS // 2), "a" * (2 * PIECE_CHARS), "line\n" * PIECE_CHARS, "\n \n" * 100,
]
SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_the_library(spark, name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        want = [len(library.encode(text)) for text in TEXTS]
    else:
        library = tokenizers.Tokenizer.from_file(path)
        want = [len(library.encode(text, add_special_tokens=False).ids) for text in TEXTS]
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, None, None), (0, "", None)]
    got = count_tokens(spark.createDataFrame(rows, SCHEMA), path).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got if r.doc_id is not None) == sorted([*enumerate(want), (0, 0)])
    assert [(r.n_bytes, r.n_tokens) for r in got if r.doc_id is None] == [(0, 0)]
    assert all(r.n_bytes == len(TEXTS[r.doc_id].encode()) for r in got if r.doc_id is not None)
    assert count_tokens(spark.createDataFrame([], SCHEMA), path).collect() == []


@pytest.mark.parametrize("blank", [" ", "\t", "\n", "\r\n"])
def test_very_long_white_space_is_encoded_as_the_library_does(blank):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    text = "before" + blank * (2_000_000 // len(blank)) + "after it"
    want = tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert load_encoder(path).ids(text).tolist() == want
    assert load_encoder(path).lengths(["", text]).tolist() == [0, len(want)]


def test_fullest_bin_leaves_the_least_slack():
    assert fullest_bin({6: 1, 5: 1, 4: 2, 3: 1}, 10) == {6: 1, 4: 1}
    assert fullest_bin({3: 5}, 10) == {3: 3}
    assert fullest_bin({7: 1}, 10) == {7: 1}


def test_plan_places_every_rank_once_and_packs_tightly():
    rng = np.random.default_rng(5)
    counts = dict(zip(range(1, 101), map(int, rng.integers(0, 400, 100))))
    plan = packing_plan(counts, 100)
    bins = defaultdict(int)
    ranks = defaultdict(list)
    for length, first, end, per_sequence, sequence, _ in plan:
        ranks[length] += range(first, end)
        for i in range(end - first):
            bins[sequence + i // per_sequence] += length
    assert {length: len(found) for length, found in ranks.items()} == {length: n for length, n in counts.items() if n}
    assert all(sorted(found) == list(range(len(found))) for found in ranks.values())
    assert max(bins.values()) <= 100
    assert len(bins) <= 1.02 * -(-sum(length * n for length, n in counts.items()) // 100)


def test_packed_pieces_rebuild_every_document(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [text[:9000] for text in TEXTS] + ["Some more words here"] * 40
    got = pack_documents(spark.createDataFrame([*((i, text, None) for i, text in enumerate(texts)), (99, None, None)], SCHEMA), path).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in got:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert set(by_document) == {*range(len(texts)), 99}
    for doc_id, pieces in by_document.items():
        text = texts[doc_id] if doc_id < len(texts) else ""
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT], "<u4")
        pieces.sort(key=lambda row: row.piece)
        assert [row.piece for row in pieces] == list(range(len(pieces)))
        assert all(row.length == 1024 for row in pieces[1:])
        at = 0
        for row in pieces:
            assert row.start == at and row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).collect() == []
