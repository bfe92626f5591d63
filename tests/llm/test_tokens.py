"""Token counts, token files and byte-level BPE against the tokenizers library."""

import os
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from estatelens.llm.bpe import ByteBpe, encode_documents, read_definition
from estatelens.llm.storage import exists
from estatelens.llm.token_counts import count_tokens
from estatelens.llm.token_files import Table, decode_ids, encode_ids, read_token_files, write_token_files
from estatelens.llm.tokenizer import TextEncoder
from estatelens.sources.scratch import run_folder

LETTERS = "abcdefghij the  \n\t  in 'sé  ß1 23,.,.!?\x1c\x85日本\U0001f600É"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    made += ["".join(rng.choice("aehintors ") for _ in range(80)) for _ in range(500)]
    marks = ["H\u0331 H\u0331. aH\u0331h, E\u0301a. I\u0307i W\u030a,", "Don't. IT'S, It.'s x.,y A.B,C.\nD", "\u0301. K\u212a. \u0130I.", "one. <|EndOfText|>. Two, TWO\ntwo"]
    return made + marks + ["a" * 5000, "=-" * 999, "a <|endoftext|> b<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n\n a"]


def test_backtracking_gives_the_merges(vocabularies, texts):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    bpe, library = ByteBpe(read_definition(path)), Tokenizer.from_file(path)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text) == ids
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_words_are_encoded_as_in_whole_texts(vocabularies, texts):
    import pyarrow as pa
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TextEncoder(read_definition(os.path.join(vocabularies, name)))
        ids, at = encoder.encode(pa.array(texts))
        assert all(encoder.tokenizer.encode(t, add_special_tokens=False).ids == ids[a:b].tolist()
                   for t, a, b in zip(texts, at, at[1:]))


def test_encode_documents_keeps_every_row(spark, vocabularies, odd_docs):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    rows = encode_documents(odd_docs, path).collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids, "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == sha256((row.text or "").encode()).hexdigest()
    assert encode_documents(odd_docs.limit(0), path).count() == 0


def test_counts_come_from_the_cache_on_a_second_run(spark, vocabularies, odd_docs):
    path, cache = os.path.join(vocabularies, "word_bpe_49k.json"), run_folder(spark, "test-cache")
    library = Tokenizer.from_file(path)
    expected = sorted((r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "", add_special_tokens=False).ids), n > 9)
                      for r in odd_docs.collect())
    for _ in range(2):
        rows = count_tokens(odd_docs, path, cache, limit=9).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
        assert sorted(map(tuple, rows)) == expected
        assert exists(spark, cache) and spark.read.parquet(cache).count() == 8  # distinct contents
    assert count_tokens(odd_docs.limit(0), path).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2048, 2049, 700_001])
def test_coded_ids_round_trip_from_any_checkpoint(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49_000).astype(np.uint32)
    seen, counts = np.unique(np.append(ids, 1), return_counts=True)
    table = Table.fit(seen.astype(np.int64), counts)
    payload = encode_ids(ids, table)
    assert (decode_ids(payload, table) == ids).all()
    assert (decode_ids(payload, table, n // 2, n // 2 + 50) == ids[n // 2:n // 2 + 50]).all()


def test_token_files_read_back_in_id_order(spark, vocabularies, odd_docs):
    path, folder = os.path.join(vocabularies, "word_bpe_49k.json"), run_folder(spark, "test-files")
    write_token_files(odd_docs, path, folder, end_id=1)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(path), 0
    for row, doc in zip(rows, odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, start, len(ids) // 4, crc32(ids))
        assert bytes(row.token_ids) == ids
        start += row.n_tokens
    write_token_files(odd_docs.limit(0), path, folder + "-empty")
    assert read_token_files(spark, folder + "-empty").count() == 0
