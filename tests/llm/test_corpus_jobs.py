"""The jobs over whole corpus tables, against plain computations on the same rows."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from baitscan.llm import chat, licenses, mixing, packing, pages, search, token_index, tokens


@pytest.fixture(scope="module")
def encode():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tokens_are_those_of_the_library(spark, encode, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    documents = table(data_dir, "documents")
    want = sorted((repr(d["doc_id"]), len((d["text"] or "").encode()), len(ids := encode(d["text"])), len(ids) > 1024) for d in documents)
    assert sorted((repr(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.document_token_counts(spark, data_dir).collect()) == want

    indexed = sorted(token_index.document_token_index(spark, data_dir).collect(), key=lambda r: r.start)
    assert sorted((repr(r.doc_id), r.n_tokens, r.ids_crc32) for r in indexed) == sorted((repr(d["doc_id"]), len(encode(d["text"])) + 1, crc([*encode(d["text"]), 0])) for d in documents)
    assert [r.start for r in indexed] == np.cumsum([0, *(r.n_tokens for r in indexed)])[:-1].tolist()
    ids = [r.doc_id for r in indexed if r.doc_id is not None]
    assert ids == sorted(ids)


def test_packed_pieces_are_the_documents_and_fill_sequences(spark, encode, sf0001):
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, sf0001).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for d in table(sf0001, "documents"):
        ids, at = [*encode(d["text"]), 2], 0
        for i, (piece, start, length, checksum) in enumerate(sorted(pieces.pop(d["doc_id"]))):
            assert (piece, start, checksum) == (i, at, crc(ids[start : start + length])) and (not i or length == 1024)
            at += length
        assert at == len(ids) and (len(ids) > 1024) == (i > 0)
    assert not pieces
    for placed in places.values():
        ends = np.cumsum([0, *(length for _, length in sorted(placed))])
        assert ends[-1] <= 1024 and [offset for offset, _ in sorted(placed)] == ends[:-1].tolist()


def test_nearest_embeddings_equal_brute_force(spark, sf0001):
    rows = [(r["vec_id"], np.floor(256 * np.array(r["embedding"], float))) for r in table(sf0001, "embeddings") if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    want = set()
    for query, vector in rows:
        if query % 50 == 0:
            scores = sorted((-int(vector @ other), vec_id) for vec_id, other in rows if vec_id != query)[:5]
            want |= {(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores, 1)}
    assert {tuple(r) for r in search.nearest_embeddings(spark, sf0001).select("query_id", "rank", "vec_id", "score").collect()} == want


def test_pages_mix_dialogues_and_licenses_cover_their_tables(spark, sf0001):
    found = {r.page_id: r for r in pages.page_texts(spark, sf0001).collect()}
    assert {i: r.url for i, r in found.items()} == {p["page_id"]: p["url"] for p in table(sf0001, "pages")}
    assert all(r.n_chars == len(r.text) and "<" not in r.text.split(" ")[0] for r in found.values())

    sizes = {d["doc_id"]: (len((d["text"] or "").encode().split()), d["source"]) for d in table(sf0001, "documents")}
    mixed = {r.doc_id: r for r in mixing.document_mix(spark, sf0001).collect()}
    assert {i: r["size"] for i, r in mixed.items()} == {i: size for i, (size, _) in sizes.items()}
    for source in {source for _, source in sizes.values()}:
        own = [mixed[i] for i, (_, other) in sizes.items() if other == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)} and abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 2 * r["size"] for r in own)

    messages = defaultdict(list)
    for m in table(sf0001, "conversations"):
        messages[m["conv_id"]].append(m)
    rendered = defaultdict(list)
    for r in chat.conversation_perspectives(spark, sf0001).collect():
        rendered[r.conv_id, r.perspective].append(r)
    assert set(rendered) == {(i, m["role"]) for i, said in messages.items() for m in said if m["role"] not in (None, "system")}
    assert all(len(rows) == len(messages[i]) for (i, _), rows in rendered.items())

    texts = {d["doc_id"]: d["text"] for d in table(sf0001, "documents")}
    notices = [(r.doc_id, r.license, r.start, r.end) for r in licenses.document_licenses(spark, sf0001).collect()]
    assert sorted(notices) == sorted((i, one["license"], one["start"], one["end"]) for i, text in texts.items() for one in licenses.find_licenses(text or ""))
