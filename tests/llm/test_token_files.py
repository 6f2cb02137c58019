"""Token files: exact round trips through the grammar, and the ids of plain encoding."""

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from reviewprep.llm import jobs, token_files
from reviewprep.llm.token_files import (WordwiseEncoder, compress, decompress, expansion_lengths, read_documents, read_range,
                                        shard_starts, write_token_files)
from reviewprep.session import work_path

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Made up for the test: blanks of all kinds, letters outside ASCII, and a special token's name as ordinary text.
PIECES = [" ", "  ", "\n", "\n\n", " \n ", "\t", " ", " ", "\x1c", "the", " word", "Été", "日本語", "123", "'ll", "don't",
          "<|endoftext|>", "🙂", "x" * 70, "!?", "\r\n", "é"]


def in_order(row):
    """Null ids first, then by id; one id's rows by the signed hash of their texts."""
    h = xxhash.xxh64_intdigest((row[1] or "").encode(), 42)
    return row[0] is not None, row[0] or 0, h - (h >> 63 << 64)


def made_up_texts(n):
    rng = random.Random(7)
    return ["", " ", "\n", "word", " word ", *["".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(n)]]


def test_words_encode_like_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 900)  # some words are forgotten and learned again
    texts = made_up_texts(1500)
    encoder = WordwiseEncoder(open(FILE, "rb").read())
    whole = [e.ids for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time, all words are known
        assert [x.tolist() for i in range(0, len(texts), 97) for x in encoder(texts[i:i + 97])] == whole
    assert encoder([]) == []


@pytest.mark.parametrize("ids", [[], [5], [5, 5], [5] * 4001, [1, 2] * 900 + [3], [1, 2, 3, 1, 2] * 500])
def test_grammar_round_trip_of_repeats(ids):
    s, pairs = compress(np.array(ids, dtype=np.uint32), 100)
    assert decompress(s, pairs, expansion_lengths(pairs, 100), 100).tolist() == ids
    assert len(s) < 40 or len(s) < len(ids) // 8


def test_grammar_decodes_any_range():
    rng = np.random.default_rng(3)
    ids = rng.zipf(1.3, 20_000).clip(0, 99).astype(np.uint32)
    s, pairs = compress(ids, 100)
    lengths = expansion_lengths(pairs, 100)
    assert len(s) < len(ids) and lengths.max() > 2
    for _ in range(300):
        a, z = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
        assert decompress(s, pairs, lengths, 100, a, z).tolist() == ids[a:z].tolist()


def test_files_hold_all_documents_in_order(spark):
    texts = [None, *made_up_texts(300), "again", "again"]
    rows = [(None if i % 50 == 3 else (i * 37 % 200), t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    shards = write_token_files(docs, work_path(spark, "tokens"), FILE)
    order = sorted(rows, key=in_order)
    tokenizer = Tokenizer.from_file(FILE)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t, _ in order]
    found = read_documents(shards).join(shard_starts(shards), ["part", "shard"]).collect()
    found = sorted((r["first"] + r["inside"], r["doc_id"] or -1, np.frombuffer(r["ids"], "<u4").tolist()) for r in found)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert found == [(s, r[0] or -1, i) for s, r, i in zip(starts, order, ids)]
    everything = sum(ids, [])
    for a, z in ((0, 1), (10, 900), (len(everything) - 5, len(everything))):
        assert read_range(shards, a, z) == everything[a:z]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_documents(write_token_files(docs, work_path(spark, "tokens"), FILE)).count() == 0


def test_positions_and_checksums(spark, odd_dir):
    tokenizer, start = Tokenizer.from_file(FILE), 0
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for doc_id, text in sorted(docs, key=in_order):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.append((start, doc_id, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = jobs.document_tokens(spark, odd_dir).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
