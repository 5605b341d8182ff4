"""Repeated passages across texts, found by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where its low bits
are all zero. The hash sees only the last few bytes, so an insertion moves no cut
beyond its own surroundings, and equal passages fall into equal chunks wherever
they stand. Chunks are compared by digest; the document of the smallest id that has
a chunk owns it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text_batches import raw_texts, text_slices

#: Bytes that the rolling hash sees, and the number of bits that are zero at a cut: chunks of about 32 bytes.
WINDOW, CUT_BITS = 16, 5
LEAST_BYTES, MOST_BYTES = 12, 128
SALTS = 8
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))
#: Scripts written without spaces, as ranges of code points: Thai to Tibetan, Burmese, Khmer, kana, Han and wide forms.
UNSPACED = ((0x0E00, 0x1000), (0x1000, 0x10C0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00), (0xFF40, 0xFFC0), (0x20000, 0x40000))


def gear_table() -> np.ndarray:
    """A random-looking 32-bit number for each byte, from the digest of the byte."""
    return np.array([xxhash.xxh32_intdigest(bytes([b]), seed=7) for b in range(256)], np.uint32)


def unspaced_table() -> np.ndarray:
    """Whether a character of a script without spaces begins with the given two bytes of UTF-8."""
    table = np.zeros(1 << 16, bool)
    table[[int.from_bytes(chr(code).encode()[:2]) for low, high in UNSPACED for code in range(low, high, 64)]] = True
    return table


def chunk_ends(text: bytes, gear: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end; the last is the text's end.

    A cut moves on to the next space, or character of a script written without
    spaces, so that no word or character is split where that can be avoided.
    A cut that follows another within ``LEAST_BYTES`` doesn't count, and a chunk
    longer than ``MOST_BYTES`` is cut at that distance; both depend on the bytes
    since the last cut only.
    """
    if not text:
        return np.zeros(0, np.int64)
    rolled, span = gear[np.frombuffer(text, np.uint8)], 1
    while span < WINDOW:
        older = rolled[:-span] << np.uint32(span)
        rolled = rolled.copy()
        rolled[span:] += older
        span *= 2
    # The newest byte counts once and the oldest is shifted by 15: the bits above 15 know the whole window.
    cuts = np.flatnonzero((rolled >> np.uint32(WINDOW - 1)) & np.uint32((1 << CUT_BITS) - 1) == 0) + 1
    cuts = cuts[np.diff(cuts, prepend=-MOST_BYTES) >= LEAST_BYTES]
    raw = np.frombuffer(text, np.uint8)
    stops = np.append(np.flatnonzero(SPACE[raw] | (raw >= 0xE0)), len(text))
    cuts = np.unique(np.append(stops[np.searchsorted(stops, cuts)], len(text)))
    begin = np.concatenate([[0], cuts[:-1]])
    more = np.maximum(cuts - begin - 1, 0) // MOST_BYTES
    if more.any():
        first = np.cumsum(more) - more
        step = np.arange(more.sum()) - np.repeat(first, more) + 1
        forced = np.repeat(begin, more) + step * MOST_BYTES
        for _ in range(3):
            forced -= (raw[forced] & 0xC0) == 0x80
        cuts = np.sort(np.concatenate([cuts, forced]))
    return cuts


def chunk_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every chunk of every text: ``id``, ``digest``, ``start`` and ``end`` (bytes), and what begins in it.

    That is ``words``, parted by spaces, and ``chars``, characters of scripts written without them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gear, unspaced = gear_table(), unspaced_table()
        for batch in text_slices(batches, "text"):
            owners, digests, starts, ends, words, chars = [], [], [], [], [], []
            for i, text in enumerate(raw_texts(batch.column("text"))):
                cuts = chunk_ends(text, gear)
                if not len(cuts):
                    continue
                begin = np.concatenate([[0], cuts[:-1]])
                raw = np.frombuffer(text, np.uint8)
                blank = SPACE[raw]
                word_starts = ~blank & np.concatenate([[True], blank[:-1]])
                owners.append(np.full(len(cuts), i))
                digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(begin.tolist(), cuts.tolist())]
                starts.append(begin)
                ends.append(cuts)
                words.append(np.add.reduceat(word_starts.astype(np.int32), begin))
                char_starts = unspaced[raw.astype(np.int32) << 8 | np.append(raw[1:], 0)]
                chars.append(np.add.reduceat(char_starts.astype(np.int32), begin))
            if owners:
                flat = lambda parts: pa.array(np.concatenate(parts).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(flat(owners)), pa.array(digests, pa.binary()), flat(starts), flat(ends), flat(words), flat(chars)], ["id", "digest", "start", "end", "words", "chars"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, digest binary, start int, end int, words int, chars int")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20, least_chars: int = 40) -> DataFrame:
    """Passages that several documents have, with what to cut so that one copy stays.

    Returns a row for each document with such a passage: ``id_col``, ``n_passages``,
    ``n_words`` in them, and ``cuts``, the spans in bytes that a document of smaller
    id has already. Neighbouring shared chunks make one passage, if at least
    ``least_words`` words begin in them, or ``least_chars`` characters of scripts
    written without spaces; in mixed passages both add up. A passage loses up to a chunk at both ends,
    so ``least_words`` lies well under the length that is sure to be found. Null and
    empty texts have no chunks; chunks that repeat within one document only are left
    alone. Ids are unique; those that are null are skipped.
    """
    chunks = chunk_texts(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    owners = chunks.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    # Every shared digest has SALTS rows, so that a passage in very many texts is joined by several tasks.
    owners = owners.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    shared = chunks.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(owners, ["digest", "salt"]).select("id", "start", "end", "words", "chars", (F.col("id") != F.col("first")).alias("later"))
    in_text = Window.partitionBy("id").orderBy("start")
    gap = F.coalesce(F.lag("end").over(in_text) != F.col("start"), F.lit(True))
    marked = shared.withColumn("gap", gap).withColumn("turn", F.col("gap") | (F.lag("later").over(in_text) != F.col("later")))
    numbered = marked.select("*", F.sum(F.col("gap").cast("int")).over(in_text).alias("passage"), F.sum(F.col("turn").cast("int")).over(in_text).alias("piece"))
    pieces = numbered.groupBy("id", "passage", "piece").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.sum("chars").alias("chars"), F.first("later").alias("later"))
    passages = pieces.groupBy("id", "passage").agg(F.sum("words").alias("words"), F.sum("chars").alias("chars"), F.collect_list(F.when(F.col("later"), F.struct("start", "end"))).alias("cuts"))
    long_enough = F.col("words") * least_chars + F.col("chars") * least_words >= least_words * least_chars
    per_text = passages.where(long_enough).groupBy("id").agg(F.count("*").alias("n_passages"), F.sum("words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("cuts"))).alias("cuts"))
    return per_text.withColumnRenamed("id", id_col)


def cut_spans(text: bytes, cuts: list[tuple[int, int]]) -> bytes:
    """The text without the given spans, which are in order and don't overlap."""
    kept, upto = [], 0
    for start, end in cuts:
        kept.append(text[upto:start])
        upto = end
    return b"".join([*kept, text[upto:]])
