"""Exact round trips through the number coder and the archive."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardsieve.llm import files, rans, token_archive

DOCS = "doc_id long, text string, ids string"
TEXTS = ["", None, " ", "one", " lead", "two  spaces", "tab \t and\n\nlines \n x", "ends in space ", "it's we'll  'tis",
         "a b  c  d", "é 𝄞 漢字 漢字", "x<|endoftext|> y <|endoftext|>z", "12 345,678 !!! ... \r\n",
         "the quick brown fox " * 3000, "\x00 \x0b \x1c x"]


@pytest.mark.parametrize("symbols", [
    np.zeros(1, int), np.arange(70000), np.random.default_rng(1).zipf(1.3, 300_000) % 50_000,
    np.r_[np.zeros(200_000, int), 1, 2, 3]])
def test_coder_returns_the_symbols(symbols):
    table = rans.FrequencyTable(np.bincount(symbols))
    assert int(table.frequency.sum()) == 1 << table.bits
    state, words = rans.encode(symbols, table)
    assert (rans.decode(len(symbols), state, words, table) == symbols).all()
    if len(words):
        with pytest.raises(ValueError):
            rans.decode(len(symbols), state, words[:-1], table)


@pytest.mark.parametrize("remembered, at_once", [(700_000, 5000), (5, 3)])
def test_ids_by_word_are_those_of_the_whole_text(monkeypatch, remembered, at_once):
    monkeypatch.setattr(token_archive, "REMEMBERED_WORDS", remembered)
    monkeypatch.setattr(token_archive, "WORDS_AT_ONCE", at_once)
    path = token_archive.default_tokenizer()
    encoder, plain = token_archive.TextEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    texts = [t or "" for t in TEXTS]
    for some in [texts, texts, *([t] for t in texts)]:
        for text, ids in zip(some, encoder.encode(some), strict=True):
            assert np.frombuffer(ids, encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_round_trip(spark, tmp_path):
    rows = [(1000 - 3 * i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (7, "same", None), (7, "same", None)]
    folder = str(tmp_path / "archive")
    token_archive.write_archive(spark.createDataFrame(rows, DOCS).repartition(5), folder, block_ids=50)
    got = sorted(token_archive.read_archive(spark, folder).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(token_archive.default_tokenizer()), 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32, row.ids) == (
            doc_id, start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row.n_tokens


def test_mixed_documents_keep_their_random_order(spark):
    rows = [(i, f"text {i}", "few" if i < 20 else "many") for i in range(400)] + [(None, "no id", "few")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").cache()
    stored = sorted(corpus_pipeline.encode(spark, mixed.repartition(5), "").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in stored]
    assert ids == [r.doc_id for r in mixed.collect()] and None in ids[1:]
    assert len(set(ids)) < len(ids) and ids != sorted(ids, key=lambda i: (i is not None, i or 0))


def test_damaged_block_is_noticed(spark, tmp_path):
    folder = str(tmp_path / "archive")
    token_archive.write_archive(spark.createDataFrame([(1, "some words to store", None)], DOCS), folder)
    (path, _), = files.listing(f"{folder}/ids", (".tok",))
    data = bytearray(open(path, "rb").read())
    data[-3] ^= 255  # made-up damage
    os.chmod(path, 0o644)
    open(path, "wb").write(data)
    with pytest.raises(Exception, match="byte 0"):
        token_archive.read_archive(spark, folder).collect()


def test_empty_table(spark, tmp_path):
    token_archive.write_archive(spark.createDataFrame([], DOCS), str(tmp_path / "archive"))
    assert token_archive.read_archive(spark, str(tmp_path / "archive")).collect() == []
