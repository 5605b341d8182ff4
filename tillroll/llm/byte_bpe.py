"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes.

The vocabulary is a file of ranks (base64 token, space, rank). The tokenizers
library works on characters, so every byte is written as one printable
character; decoding reverses that table. Texts are cut where the split pattern
ends a match whatever stands around, so the segments can be encoded one by one,
and a segment that occurs again is encoded once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_batches import ragged, raw_texts, spread_ranges, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Segments that are surely one match: Latin letters or ASCII digits, with or without a space.
ONE_MATCH = re.compile(r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[0-9]+)")
#: Segments that a task remembers before it starts afresh; a limit on memory only.
REMEMBERED = 200_000
#: New segments in one call; their encodings take far more memory than the ids that are kept.
PER_CALL = 5_000
#: Text that is split into segments at one time; a limit on memory only.
SLICE_BYTES = 1 << 20


def read_ranks(path: str) -> bytes:
    """The rank file's content, read once where the job starts and shipped with the tasks (under 1 MB for 50,000 tokens)."""
    with open(path, "rb") as f:
        return f.read()


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it is printable Latin-1, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def build_tokenizer(ranks: bytes):
    """A tokenizer whose merges are all ways to join two tokens into a third, ordered by the third's rank."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in token_bytes(ranks).values()}
    vocabulary = {written[token]: rank for rank, token in token_bytes(ranks).items()}
    merges = [
        (written[token[:i]], written[token[i:]])
        for _, token in sorted(token_bytes(ranks).items())
        for i in range(len(token) - 1, 0, -1)
        if token[:i] in written and token[i:] in written
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


def _byte_classes() -> np.ndarray:
    """Letters 1, digits 2, other visible ASCII 4, the apostrophe 8, first bytes of characters that are never white space 16, the rest 0."""
    classes = np.zeros(256, np.uint8)
    classes[0x21:0x7F] = 4
    classes[ord("'")] = 8
    classes[ord("0") : ord("9") + 1] = 2
    for first in "Aa":
        classes[ord(first) : ord(first) + 26] = 1
    classes[0xC3:0xF5] = 16
    classes[0xE1:0xE4] = 0
    return classes


CLASSES = _byte_classes()


def segment_starts(text: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text, whether the split pattern surely starts a match there.

    That is at a space before a visible character, and where letters, digits and
    other visible characters meet or white space follows them. An apostrophe may
    take the letters after it into its match. Only ASCII is told apart.
    """
    kind = CLASSES[text]
    starts = np.zeros(len(text), bool)
    starts[:1] = True
    before, here = kind[:-1], kind[1:]
    space = (text == 32) | (text - np.uint8(9) < 5)
    # Runs of other characters may hold apostrophes.
    starts[1:] = ((before & 7) > 0) & (((here & 15) > 0) & (here != before) & ((before | here) != 12) | space[1:])
    starts[:-1] |= (text[:-1] == 32) & (here > 0)
    return starts


class SegmentEncoder:
    """Encodes segments and remembers them: token ids and offsets lie end to end in three arrays."""

    def __init__(self, ranks: bytes):
        self.tokenizer = build_tokenizer(ranks)
        self.model = self.tokenizer.model
        self.written = dict(enumerate(byte_characters()))
        of = token_bytes(ranks)
        self.sizes = np.array([len(of.get(k, b"")) for k in range(max(of) + 1)], np.int64)
        self.forget()

    def forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids, self.starts, self.ends = (np.zeros(0, np.int32) for _ in range(3))
        self.first, self.count, self.chars = (np.zeros(0, np.int64) for _ in range(3))

    def number(self, segments: list[bytes]) -> np.ndarray:
        """The number of every segment, all of them different; new ones are encoded together."""
        new = [s for s in segments if s not in self.index]
        for k in range(0, len(new), PER_CALL):
            self.add(new[k : k + PER_CALL])
        return np.fromiter(map(self.index.__getitem__, segments), np.int64, len(segments))

    def add(self, segments: list[bytes]) -> None:
        texts = [s.decode() for s in segments]
        # One match of the split pattern needs no splitting, which takes longer than the merges.
        whole = [ONE_MATCH.fullmatch(t) is not None for t in texts]
        others = iter(self.tokenizer.encode_batch([t for t, w in zip(texts, whole) if not w], add_special_tokens=False))
        ids = [[t.id for t in self.model.tokenize(s.decode("latin-1").translate(self.written))] if w else next(others).ids for s, w in zip(segments, whole)]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, count.sum())
        # A token's bytes tell its place, and the first bytes of characters before it how many there are.
        joined = np.frombuffer(b"".join(segments), np.uint8)
        character = np.cumsum((joined & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.sizes[flat])
        chars = np.fromiter(map(len, texts), np.int64, len(texts))
        before = np.repeat(np.cumsum(chars) - chars, count)
        self.first = np.append(self.first, len(self.ids) + np.cumsum(count) - count)
        self.count, self.chars = np.append(self.count, count), np.append(self.chars, chars)
        self.starts = np.append(self.starts, (character[ends - self.sizes[flat]] - before).astype(np.int32))
        self.ends = np.append(self.ends, (character[ends - 1] + 1 - before).astype(np.int32))
        self.ids = np.append(self.ids, flat)
        self.index.update(zip(segments, range(len(self.index), len(self.index) + len(segments))))


@lru_cache(maxsize=1)
def shared_encoder(ranks: bytes) -> SegmentEncoder:
    """One encoder for all tasks that a worker process runs."""
    return SegmentEncoder(ranks)


def cut(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The segments of all texts, one after the other, and how many each text has; null and empty texts have none."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.binary()), b"")])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    starts = segment_starts(text)
    starts[ends[:-1][np.diff(ends) > 0]] = True
    at = np.flatnonzero(starts)
    bounds = pa.py_buffer(np.append(at, len(text)).astype(np.int32))
    segments = pa.Array.from_buffers(pa.binary(), len(at), [None, bounds, pa.py_buffer(text)])
    return segments.dictionary_encode(), np.diff(np.searchsorted(at, ends))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``id_col``, ``ids`` and, for each token, ``starts`` and ``ends``: the
    characters it touches, end exclusive. Two tokens that share a character's
    bytes both name that character. A null or empty text has empty lists. Other
    columns of ``docs`` are not read, whatever their names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks)
        try:
            yield from encoded(encoder, batches)
        finally:
            # The process stays for tasks of other jobs, which need the memory.
            encoder.forget()
            pa.default_memory_pool().release_unused()

    def encoded(encoder: SegmentEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            if len(encoder.index) > REMEMBERED:
                encoder.forget()
            segments, per_text = cut(batch.column("text"))
            numbers = encoder.number(segments.dictionary.to_pylist())[segments.indices.to_numpy()]
            ids, starts, ends, first, count, chars = encoder.ids, encoder.starts, encoder.ends, encoder.first, encoder.count, encoder.chars
            tokens, ahead = count[numbers], np.concatenate([[0], np.cumsum(chars[numbers])])
            of_text = np.concatenate([[0], np.cumsum(per_text)])
            begin = ahead[:-1] - np.repeat(ahead[of_text[:-1]], per_text)
            at, shift = spread_ranges(first[numbers], tokens), np.repeat(begin, tokens)
            so_far = np.concatenate([[0], np.cumsum(tokens)])
            lengths = np.diff(so_far[of_text])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(ragged(x, lengths, pa.int32()) for x in (ids[at], starts[at] + shift, ends[at] + shift))],
                ["id", "ids", "starts", "ends"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"id {kind}, ids array<int>, starts array<int>, ends array<int>")
    return out.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids", keep: Sequence[str] = ()) -> DataFrame:
    """The bytes that token ids stand for.

    Returns ``id_col``, the columns in ``keep`` and ``decoded`` (binary). A
    character split over tokens comes back whole, because bytes are joined before
    anything reads them as UTF-8; see ``as_text`` for ids cut inside a character.
    Null ids give an empty result; an id outside the vocabulary is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = token_bytes(ranks)
        # A rank that the vocabulary lacks is null.
        table = pa.array([of.get(k) for k in range(max(of) + 1)], pa.binary())
        for whole in batches:
            for k in range(0, whole.num_rows, 256):
                batch = whole.slice(k, 256)
                ids = batch.column("ids")
                tokens = table.take(ids.flatten())
                if tokens.null_count:
                    raise ValueError("a token id is outside the vocabulary")
                so_far = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
                # The tokens' bytes lie end to end, so a text is all between its first and last one.
                _, bounds, content = tokens.buffers()
                ends = np.frombuffer(bounds, np.int32)[tokens.offset + so_far] if len(tokens) else np.zeros(len(so_far), np.int32)
                found = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), content or pa.py_buffer(b"")])
                kept = batch.drop_columns(["ids"])
                yield pa.RecordBatch.from_arrays([*kept.columns, found], [*kept.schema.names, "decoded"])

    rows = encoded.select(F.col(ids_col).alias("ids"), id_col, *keep)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "ids")
    return rows.mapInArrow(run, f"{kinds}, decoded binary")


def as_text(decoded: Column | str) -> Column:
    """Decoded bytes as text; what is left of a character that the ids cut off becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(decoded) if isinstance(decoded, str) else decoded), F.lit(""))
