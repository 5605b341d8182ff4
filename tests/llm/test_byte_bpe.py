"""Encoding agrees with a second tokenizer library, and decoding gives every text back."""

from __future__ import annotations

import itertools
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from tillroll.llm import byte_bpe

ODD = [
    None, "", " ", "  two  spaces ", "tab\t\nline\n\n  next", "it's we'll 'S", "naïve café ß 你好 😀👩‍💻", "\x00\x1c\x85\xa0 x", "-----===== ---", "<|endoftext|> a",
    "word " * 3000, "x" * 5000, "12345 678,90", " lead", "trail ", "á é", "  　 end",
]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_offsets_and_round_trip(spark, ranks):
    random.seed(3)
    parts = ["a", "the", " ", "\n", "!", "'s", "é", "你", "😀", "0", "-", "--", "\t", "\xa0", "_", "Ing"]
    texts = ODD + ["".join(random.choices(parts, k=random.randint(1, 60))) for _ in range(400)]
    # Columns named like the outputs must not disturb it.
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in enumerate(texts)], "doc_id long, text string, ids int, starts string").repartition(3)
    encoded = byte_bpe.encode(docs, ranks)
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={v: k for k, v in byte_bpe.token_bytes(ranks).items()}, special_tokens={})
    rows = encoded.collect()
    assert len(rows) == len(texts)
    table = byte_bpe.token_bytes(ranks)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == other.encode_ordinary(text), repr(text)[:80]
        for i, a, b in zip(r.ids, r.starts, r.ends):
            assert table[i] in text[a:b].encode(), (text, i, a, b)
    back = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(encoded, ranks).collect()}
    assert back == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_ids_cut_inside_a_character(spark, ranks):
    face = [r.ids for r in byte_bpe.encode(spark.createDataFrame([(1, "a 🜂")], "doc_id long, text string"), ranks).collect()][0]
    cut = spark.createDataFrame([(1, face[:-1]), (2, None), (3, face)], "doc_id long, ids array<int>")
    got = {r.doc_id: r.t for r in byte_bpe.decode(cut, ranks).select("doc_id", byte_bpe.as_text("decoded").alias("t")).collect()}
    assert got[1].startswith("a ") and got[1].endswith("�") and got[2] == "" and got[3] == "a 🜂"


def test_empty_table(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0


def test_a_task_leaves_no_segments_in_its_process(spark, ranks):
    docs = spark.createDataFrame([(i, f"some words of text {i}") for i in range(40)], "doc_id long, text string").repartition(4)
    assert byte_bpe.encode(docs, ranks).where("size(ids) > 0").count() == 40

    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(byte_bpe.shared_encoder(ranks).index)], pa.int64())})

    assert {r.n for r in docs.mapInArrow(remembered, "n long").collect()} == {0}


def test_a_word_is_encoded_once_whatever_follows_it(ranks):
    segments, per_text = byte_bpe.cut(pa.array([" word, word. word; word\n word's (word) 12word", None, "", " word"]))
    assert per_text.tolist() == [len(segments) - 1, 0, 0, 1]
    assert b"".join(segments.to_pylist()) == b" word, word. word; word\n word's (word) 12word word"
    assert segments.to_pylist().count(b" word") == 6 and {b"word", b" 12", b"'s"} <= set(segments.to_pylist())


def test_segments_are_encoded_like_the_whole_text(ranks):
    """Every pair and triple of characters of different kinds, against the tokenizer on the whole text."""
    kinds = ["a", "s", "Z", "7", "'", "!", "_", " ", "\n", "\x1c", "\x7f", "\x85", "\xa0", "é", "ß", "×", "\u0301", "\u2003", "\u3000", "“", "你", "٣", "😀"]
    texts = ["".join(t) for t in itertools.product(kinds, repeat=3)]
    encoder = byte_bpe.SegmentEncoder(ranks)
    segments, per_text = byte_bpe.cut(pa.array(texts))
    numbers = encoder.number(segments.dictionary.to_pylist())[segments.indices.to_numpy()]
    ids = [encoder.ids[encoder.first[n] : encoder.first[n] + encoder.count[n]].tolist() for n in numbers]
    parts = iter(ids)
    for text, n in zip(texts, per_text):
        assert sum((next(parts) for _ in range(n)), []) == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
