"""Token blocks: exact round trips of the coder and of whole documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import range_coder, token_blocks
from tally.llm.token_blocks import default_tokenizer, read_tokens, write_tokens


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 65533)), max_size=300), max_size=5))
def test_coder_round_trip(blocks):
    coded = range_coder.encode([np.array(b, np.uint32) for b in blocks])
    assert [b.tolist() for b in range_coder.decode(coded)] == blocks
    for one, ids in zip(coded, blocks, strict=True):  # every block can be read alone
        assert range_coder.decode([one])[0].tolist() == ids


def test_repeats_are_coded_briefly_and_damage_is_found():
    ids = np.array([5, 900, 17, 40_000] * 2000, np.uint32)
    code = range_coder.encode([ids])[0]
    assert len(code) < len(ids) // 10
    with pytest.raises(ValueError):
        range_coder.decode([code[:-1] + bytes([code[-1] ^ 1])])


def test_runs_give_the_ids_of_whole_texts():
    """Characters of all kinds beside each other, remembered across calls."""
    rng = random.Random(1)
    path = default_tokenizer()
    encoder, plain = token_blocks.WordEncoder(path, 1), Tokenizer.from_file(path)
    bits = [*"aBz09.,-_!\"'`~^$<>|&\x1c\x01\x00\u0301éßİΣς«»—語ǅ٣²\u00a0\u2003\u0085 \t\n", "'s", "'T", "'ll", "<|", "<|ENDoftext|>", "<|endoftext|>", "word", " "]
    for _ in range(30):
        texts = ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(200)]
        ids, sizes = encoder.encode(pa.array(texts))
        found = np.split(ids, np.cumsum(sizes)[:-1])
        for text, one in zip(texts, found, strict=True):
            assert one.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1], text


def test_damaged_dictionary_fails(spark, tmp_out):
    write_tokens(spark.createDataFrame([(1, "some words")], "doc_id bigint, text string"), tmp_out + "/t", default_tokenizer())
    table = spark.read.parquet(tmp_out + "/t")
    table.withColumn("dictionary", F.reverse("dictionary")).write.parquet(tmp_out + "/damaged")
    with pytest.raises(Exception, match="damaged dictionary"):
        read_tokens(spark, tmp_out + "/damaged").collect()


def test_documents_in_order(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(token_blocks, "KNOWN_RUNS", 20)
    rng = random.Random(1)
    bits = ["The", "don't", "stop", "3,141", "é́x", "a\x1cb", "a b", "<|endoftext|>", "x<|startoftext|>y", "ΟΔΟΣ", "\r\n", "\t", "  ", "日本語", "%%%$"]
    texts = [" ".join(rng.choices(bits, k=rng.randrange(0, 80))) for _ in range(200)] + [None, "", "word " * 60_000]
    rows = [(i * 37 % 1000 - 100, t, "s", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None), (-100, "again", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part string, start int")
    write_tokens(docs.repartition(4), tmp_out + "/t", default_tokenizer())
    got = read_tokens(spark, tmp_out + "/t").orderBy("start").collect()
    plain = Tokenizer.from_file(default_tokenizer())
    expected = sorted((str(i), *plain.encode(t or "", add_special_tokens=False).ids, 1) for i, t, *_ in rows)
    assert sorted((str(r.doc_id), *r.ids) for r in got) == expected
    start = 0
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += len(r.ids)
    ids = [r.doc_id for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert token_blocks.token_table(docs.limit(0), tmp_out + "/e", default_tokenizer()).count() == 0
