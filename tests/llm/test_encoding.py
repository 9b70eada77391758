"""Ids, spans, token files and packed sequences against the tokenizer libraries."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from trackwise.llm import byte_pairs, grammar, packing, pieces, token_files

TEXTS = st.lists(st.sampled_from([*"ab é日😀\n\t '1!▁<|>\xa0\x1c", "<|endoftext|>"]), max_size=30).map("".join)


def _ids(vocabulary, text):
    return [*_library(vocabulary).encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_byte_pairs_equal_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = byte_pairs.encoder(path)
    assert coder.encode(text).tolist() == _library(path).encode(text, add_special_tokens=False).ids
    assert coder.decode(coder.encode(text)) == text


def test_added_tokens_in_texts(vocabulary, tmp_path):
    coder, text = byte_pairs.encoder(vocabulary), "a  <|endoftext|>  b"
    assert 50256 in coder.encode(text) and 50256 not in coder.encode_plain(text)
    assert coder.decode(coder.encode(text)) == coder.decode(coder.encode_plain(text)) == text
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    token = content["added_tokens"][0]
    longer = token | {"id": 50257, "content": "<|endoftext|>>"}
    for number, options in enumerate([{}, {"lstrip": True}, {"single_word": True}]):
        path = tmp_path / f"{number}.json"
        path.write_text(json.dumps(content | {"added_tokens": [token, longer | options]}))
        for text in ("a <|endoftext|>> b", "a<|endoftext|>>b <|endoftext|>"):
            assert byte_pairs.BytePairEncoder(str(path)).encode(text).tolist() == _library(str(path)).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", ["\n", " ", "\u3000 "])
def test_very_long_white_space(vocabulary, space):
    coder, run = byte_pairs.encoder(vocabulary), space * (1_200_000 // len(space))
    for text in (run, f"a{run}b  c", f"a \x1c{run}\x1c1", f"{run}<|endoftext|>{run}'s"):
        assert coder.encode(text).tolist() == _library(vocabulary).encode(text, add_special_tokens=False).ids


_libraries = {}


def _library(path):
    if path not in _libraries:
        _libraries[path] = Tokenizer.from_file(path)
    return _libraries[path]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_pieces_equal_the_library_and_cover_the_text(text):
    coder = pieces.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = coder.encode(text)
    assert found.ids.tolist() == coder.library.encode(text)
    if text:
        assert found.starts[0] == 0 and found.ends[-1] == len(text.encode())
        assert (found.starts[1:] == found.ends[:-1]).all()


def test_character_map_equals_the_library(piece_model):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    coder = pieces.PieceEncoder(piece_model)
    spec = next(v for n, v in pieces.message_fields(library.serialized_model_proto()) if n == 3)
    coder.map, coder.trims = pieces.CharacterMap(dict(pieces.message_fields(spec))[2]), True
    for text in ("Ａｂ  ｃ①", " ㍿　x ", "ｶﾞ か゛\n", "", "  ", "éa"):
        normal, places = coder.normalised(text)
        assert normal == library.normalize(text)
        assert len(places) == len(normal.encode()) + 1


def test_piece_columns(spark, odd_documents, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    rows = odd_documents.select("text", pieces.digest_pieces(F.col("text"), piece_model).alias("d"), pieces.encode_pieces(F.col("text"), piece_model).alias("p"))
    for row in rows.collect():
        ids = [*library.encode(row["text"] or ""), 2]
        assert row["d"]["n_tokens"] == len(ids) and row["p"]["ids"] == ids[:-1]
        assert row["d"]["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["d"]["decoded_sha256"] == sha256(library.decode(ids).encode()).hexdigest()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=200), st.integers(0, 200), st.integers(0, 200))
def test_grammar_round_trip(ids, a, b):
    ids = np.array(ids, np.uint32)
    made = grammar.compress(ids, 10)
    low, high = sorted((min(a, len(ids)), min(b, len(ids))))
    assert (made.expand(made.sequence) == ids).all()
    assert (made.ids(low, high) == ids[low:high]).all()


def test_grammar_shortens_repeated_text():
    ids = np.tile(np.arange(50, dtype=np.uint32), 400)
    assert len(grammar.compress(ids, 50).sequence) < len(ids) / 8


def test_token_files_read_back(spark, odd_documents, vocabulary, scratch):
    path = os.path.join(scratch, "ids")
    documents = odd_documents.union(spark.createDataFrame([(None, "no id", 0, "")], odd_documents.schema))
    token_files.write_token_files(documents, path, vocabulary)
    found = sorted(token_files.read_document_spans(spark, path).collect(), key=lambda r: r["start"])
    rows = sorted(documents.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    start = 0
    for row, got in zip(rows, found, strict=True):
        ids = np.array(_ids(vocabulary, row["text"]), "<u4")
        assert tuple(got) == (row["doc_id"], start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_nothing(spark, no_documents, vocabulary, scratch):
    token_files.write_token_files(no_documents, os.path.join(scratch, "ids"), vocabulary)
    assert token_files.read_document_spans(spark, os.path.join(scratch, "ids")).count() == 0


@pytest.mark.parametrize("capacity", [16, 1024])
def test_packing_places_every_id_once(spark, odd_documents, vocabulary, capacity):
    places = defaultdict(list)
    documents = defaultdict(list)
    for r in packing.pack_documents(odd_documents, vocabulary, capacity).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append(r)
    for rows in places.values():
        end = 0
        for offset, length in sorted(rows):
            assert offset == end
            end += length
        assert end <= capacity
    for doc_id, text in enumerate(ODD_TEXTS):
        ids, copies = np.array(_ids(vocabulary, text), "<u4"), 2 if doc_id == 5 else 1
        assert sum(r["length"] for r in documents[doc_id]) == len(ids) * copies
        for r in documents[doc_id]:
            assert crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
            assert r["length"] == capacity or not r["piece"]


def test_packing_nothing(no_documents, vocabulary):
    assert packing.pack_documents(no_documents, vocabulary).count() == 0


def test_patterns_are_near_the_least_possible():
    random = np.random.default_rng(5)
    lengths = dict(zip(*(a.tolist() for a in np.unique(random.integers(1, 101, 5000), return_counts=True))))
    chosen, placed = packing.patterns(lengths, 100), defaultdict(int)
    for pattern, times in chosen:
        assert sum(length * n for length, n in pattern) <= 100
        for length, n in pattern:
            placed[length] += n * times
    assert placed == lengths
    assert sum(t for _, t in chosen) <= 1.03 * math.ceil(sum(k * n for k, n in lengths.items()) / 100)
