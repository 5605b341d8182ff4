"""Near copies among texts, by an LSH forest over MinHash signatures.

Each tree orders all texts by its own part of their signatures. Texts that agree
on the first values of a tree stand in one region, and within it those with the
longest common prefix stand side by side, so a crowded region is searched at
greater depth by itself. Neighbours whose signatures agree often enough are
candidates; a candidate is a link only if the full sets of word shingles are
similar enough. Linked texts form groups.

The search goes on in rounds, and only between texts that are still in different
groups. Neighbours of one group then count as one, so texts on both sides of a
large group come to stand side by side. Copies that were each changed on their own are
often similar to their original only, which stands far from most of them in a
crowded region. So each text is also compared with the lead of its region, the
text that most others share whole signature parts with. The first round does so
before most neighbours are paired, and joins most of each large group. A round makes
at most a fixed number of pairs for each text, and sketches leave out nearly all that
are not similar enough. The rounds end when one over all trees finds no link. Texts with
equal sets are one entry from the start.

All joins sort and merge: both sides grow with the texts, so none is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.llm.id_filters import make_filter, passes
from tillroll.llm.text_batches import ragged, raw_texts, text_slices
from tillroll.session import materialize

TREES, SHARED, DEPTH = 16, 2, 6
#: Bits of a sketch that tell how many shingles only one of two sets has; sets of more than about 1,000 fill them.
ODD_BITS = 512
#: How many places ahead in a tree's order a text looks for candidates.
AHEAD = 8
#: Pieces that the copies of one text are dealt to.
PIECES = 256
#: Links that a task holds at a time while it joins them up, 16 bytes each; a limit on memory only.
LINKS_HELD = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit on memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, hashes: WordHashes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` lower-case words; a shorter text is one run, an empty one none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    run = np.full(len(ids) - size + 1, size, np.uint64)
    for k in range(size):
        run = _mixed(run + ids[k : k + len(run)])
    return np.unique(run)


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set, ``regions`` and ``orders``, for each tree the first values and the rest, and a ``sketch`` for ``compared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        salt = _mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) * MULTIPLIER)[:, None] | np.uint64(1)
        for batch in text_slices(batches, "text"):
            count, digest, regions, orders, sketch = [], [], [], [], []
            for text in raw_texts(batch.column("text")):
                own = shingles(text, hashes)
                count.append(len(own))
                if not len(own):
                    digest.append(None)
                    regions.append([])
                    orders.append([])
                    sketch.append(None)
                    continue
                least = reduce(np.minimum, (((own[k : k + 4096] * salt) >> np.uint64(32)).min(1) for k in range(0, len(own), 4096)))
                digest.append(xxhash.xxh3_128_digest(own.tobytes()))
                bits = (_mixed(least * MULTIPLIER) & np.uint64(15)).astype(np.uint8)
                odd = np.packbits(np.bincount((own & np.uint64(ODD_BITS - 1)).astype(np.int64), minlength=ODD_BITS) & 1)
                sketch.append((bits[::2] << 4 | bits[1::2]).tobytes() + odd.tobytes() + len(own).to_bytes(4, "little"))
                least = least.astype(">u4").reshape(TREES, DEPTH)
                regions.append([xxhash.xxh3_64_intdigest(bytes([t]) + least[t, :SHARED].tobytes()) - (1 << 63) for t in range(TREES)])
                orders.append([least[t, SHARED:].tobytes() for t in range(TREES)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(count, pa.int64()), pa.array(digest, pa.binary()), pa.array(regions, pa.list_(pa.int64())), pa.array(orders, pa.list_(pa.binary())), pa.array(sketch, pa.binary())],
                ["id", "n_shingles", "digest", "regions", "orders", "sketch"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, digest binary, regions array<long>, orders array<binary>, sketch binary")


def least_agreement(percent: int) -> int:
    """Equal values that two sketches need: five deviations below what sets of this similarity have on average."""
    values, equal = TREES * DEPTH, percent / 100 + (1 - percent / 100) / 16
    return int(values * equal - 5 * (values * equal * (1 - equal)) ** 0.5)


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many values every row of ``a`` has in common with that of ``b``; rows are values of four bits, two in a byte."""
    unlike = a ^ b
    return (unlike < 16).sum(1) + ((unlike & 15) == 0).sum(1)


def most_odd(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles at most only one of two similar sets has, for the sum of their sizes, and how many bits at most differ then.

    A bit tells whether an odd number of a set's shingles fall on it, so shingles of
    both sets cancel out. The limit is five deviations above the average.
    """
    apart = sizes * (100 - percent) / (100 + percent)
    left = np.exp(-2 * apart / ODD_BITS)
    spread = np.sqrt(np.maximum(ODD_BITS / 4 * (1 - left**2) - apart * left**2, 0))
    return apart, np.minimum(apart, ODD_BITS / 2 * (1 - left) + 5 * spread + 1)


def compared(a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many signature values the sketches in each row of ``a`` and ``b`` have in common, and whether their sets can be similar enough."""
    values, odd = TREES * DEPTH // 2, TREES * DEPTH // 2 + ODD_BITS // 8
    agree = agreement(a[:, :values], b[:, :values])
    left, right = (np.ascontiguousarray(x[:, odd:]).view("<u4")[:, 0].astype(np.int64) for x in (a, b))
    apart, most = most_odd(left + right, percent)
    differ = np.bitwise_count(a[:, values:odd] ^ b[:, values:odd]).sum(1)
    return agree, (agree >= least_agreement(percent)) & (abs(left - right) <= apart) & (differ <= most)


def pairs_in_order(region: np.ndarray, group: np.ndarray, ahead: int, seen: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places of neighbours in one region but different groups, the later one from place ``seen`` on.

    Neighbours are at most ``ahead`` places apart, or so many runs of one group apart, which then are one place each.
    """
    starts = np.flatnonzero(np.concatenate([[True], (region[1:] != region[:-1]) | (group[1:] != group[:-1])]))
    ends = np.append(starts[1:], len(region)) - 1
    left, right = [], []
    for apart in range(1, ahead + 1):
        left += [np.arange(max(0, len(region) - apart)), ends[:-apart]]
        right += [np.arange(apart, max(apart, len(region))), starts[apart:]]
    a, b = np.concatenate(left), np.concatenate(right)
    near = (b >= seen) & (region[a] == region[b]) & (group[a] != group[b])
    return a[near], b[near]


def hubs_in_order(region: np.ndarray, seen: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The hub of every place from ``seen`` on, and the place; the first one of a region has none.

    A hub is the place itself with the last hexadecimal digit that isn't zero set to
    zero, counted within the region. So a few steps lead from any place to the first
    one, and no place is the hub of many.
    """
    starts = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
    start = np.repeat(starts, np.diff(np.append(starts, len(region))))
    place = np.arange(len(region))
    nth = place - start
    hub = np.select([nth & low > 0 for low in (15, 255, 4095)], [nth & ~low for low in (15, 255, 4095)], 0)
    own = (place >= seen) & (nth > 0)
    return (start + hub)[own], place[own]


def crowded_places(signed: DataFrame) -> DataFrame:
    """``tree``, ``region``, ``rest``, ``id`` and ``sketch`` of texts in regions that hold different sets; most texts have none."""
    regions = signed.select(F.explode("regions").alias("region"), F.xxhash64("digest").alias("own")).groupBy("region").agg(F.min("own").alias("low"), F.max("own").alias("high"))
    shipped = signed.sparkSession.sparkContext.broadcast(make_filter(regions.where("low < high"), "region"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = batch.column("regions").flatten().to_numpy()
            at = np.flatnonzero(passes(shipped.value, region))
            own = pa.array(at // TREES)
            yield pa.RecordBatch.from_arrays(
                [pa.array((at % TREES).astype(np.int32)), pa.array(region[at]), batch.column("orders").flatten().take(pa.array(at)), batch.column("id").take(own), batch.column("sketch").take(own)],
                ["tree", "region", "rest", "id", "sketch"],
            )

    return signed.select("id", "regions", "orders", "sketch").mapInArrow(run, "tree int, region long, rest binary, id long, sketch binary")


def neighbours(places: DataFrame, ahead: int, percent: int, hubs: bool = False) -> DataFrame:
    """``a``, ``b``, their groups ``in_a`` and ``in_b``, and how many values of their sketches ``agree``; pairs can repeat.

    The orders are dealt out by range, so a crowded region spreads over many
    tasks. The rows at both ends of every task are paired once more with those of
    the tasks beside it. With ``hubs``, texts are paired with their hubs too, so that links
    within a large group don't form one long chain.
    """
    own = ["region", "rest", "id", "component", "sketch"]
    kind = "a long, b long, in_a long, in_b long, agree int, region long, rest binary, id long, component long, sketch binary"
    names = [part.split()[0] for part in kind.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    types = [kinds[part.split()[1]] for part in kind.split(", ")]

    def edge(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.nulls(rows.num_rows, t) for t in types[:5]), *rows.columns], names)

    def run(batches: Iterator[pa.RecordBatch], ends: bool = True) -> Iterator[pa.RecordBatch]:
        tail, first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if ends and first < ahead:
                yield edge(batch.slice(0, ahead - first))
                first += min(batch.num_rows, ahead - first)
            table = pa.Table.from_batches([*([tail] if tail else []), batch]).combine_chunks()
            region, ids, group = (table[c].to_numpy() for c in ("region", "id", "component"))
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
            seen = tail.num_rows if tail else 0
            a, b = pairs_in_order(region, group, ahead, seen)
            if hubs:
                a, b = (np.concatenate(both) for both in zip((a, b), hubs_in_order(region, seen)))
            for k in range(0, len(a), 100_000):
                x, y = a[k : k + 100_000], b[k : k + 100_000]
                agree, near = compared(sketch[x], sketch[y], percent)
                x, y, agree = x[near], y[near], agree[near]
                x, y = np.where(ids[x] < ids[y], x, y), np.where(ids[x] < ids[y], y, x)
                found = [ids[x], ids[y], group[x], group[y], agree.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), *(pa.nulls(len(x), t) for t in types[5:])], names)
            # The last rows, and the last row of the last runs of one group, meet the next batch.
            turns = np.flatnonzero((region[1:] != region[:-1]) | (group[1:] != group[:-1]))[-ahead:]
            stay = np.union1d(turns, np.arange(max(0, len(ids) - ahead), len(ids)))
            tail = table.take(pa.array(stay)).combine_chunks().to_batches()[0]
        if ends and tail:
            yield edge(tail)

    # A region of one group has no pairs and needn't be sorted.
    groups = places.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = places.sparkSession.sparkContext.broadcast(make_filter(groups.where("low < high"), "region"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(mixed.value, batch.column("region").to_numpy())))

    rows = places.select(*own).mapInArrow(keep, "region long, rest binary, id long, component long, sketch binary")
    order = ["region", "rest", "id"]
    found = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, kind))
    edges = found.where("id is not null").select(*own).coalesce(1).distinct().sortWithinPartitions(*order)
    across = edges.mapInArrow(lambda batches: run(batches, ends=False), kind)
    return found.where("id is null").unionByName(across).select(*names[:5])


def well_known(places: DataFrame) -> DataFrame:
    """``id`` and ``known``: with how many texts it shares the whole of a signature part, summed over all trees; texts that share none are missing."""
    whole = places.select(F.xxhash64("region", "rest").alias("part"), "id")
    crowds = whole.groupBy("part").agg(F.count("*").alias("crowd")).where("crowd > 1")
    return whole.join(crowds.hint("merge"), "part").groupBy("id").agg(F.sum("crowd").alias("known"))


def led_pairs(places: DataFrame, sketches: DataFrame, ahead: int, percent: int) -> DataFrame:
    """Pairs like those of ``neighbours``, of each text in a crowded region with the region's lead, and with that of its part.

    The parts of a region agree on two more values. A lead is the text of the
    highest ``rank``. Only ids are shuffled with the regions; ``sketches`` (``id``,
    ``sketch``) come to the distinct pairs.
    """
    groups = places.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    crowded = places.sparkSession.sparkContext.broadcast(make_filter(groups.where((F.col("low") < F.col("high")) & (F.col("n") > ahead + 1)), "region"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(crowded.value, batch.column("region").to_numpy())))

    part = F.xxhash64("region", F.substring("rest", 1, 8)).alias("part")
    rows = places.select("region", part, "id", "component", "rank").mapInArrow(keep, "region long, part long, id long, component long, rank long")
    rows = rows.select(F.explode(F.array("region", "part")).alias("part"), "id", "component", "rank")
    leads = rows.groupBy("part").agg(F.max_by("id", "rank").alias("lead"), F.max_by("component", "rank").alias("in_lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = rows.drop("rank").join(leads.hint("merge"), "part").where("component != in_lead")
    first = F.col("id") < F.col("lead")
    ordered = lambda x, y: (F.when(first, F.col(x)).otherwise(F.col(y)), F.when(first, F.col(y)).otherwise(F.col(x)))
    (a, b), (in_a, in_b) = ordered("id", "lead"), ordered("component", "in_lead")
    pairs = met.select(a.alias("a"), b.alias("b"), in_a.alias("in_a"), in_b.alias("in_b")).distinct()
    both = pairs.join(sketches.toDF("a", "left").hint("merge"), "a").join(sketches.toDF("b", "right").hint("merge"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("left", "right"))
                agree, near = compared(left, right, percent)
                found = pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(agree.astype(np.int32))], ["a", "b", "in_a", "in_b", "agree"])
                yield found.filter(pa.array(near))

    return both.select("a", "b", "in_a", "in_b", "left", "right").mapInArrow(run, "a long, b long, in_a long, in_b long, agree int")


def linked(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Those of the pairs whose full shingle sets have ``percent`` or more of their union in common."""

    asked = docs.sparkSession.sparkContext.broadcast(make_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            few = whole.filter(pa.array(passes(asked.value, whole.column("id").to_numpy())))
            for batch in text_slices([few], "text"):
                own = [shingles(t, hashes).view(np.int64) for t in raw_texts(batch.column("text"))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), ragged(np.concatenate(own), np.array([len(x) for x in own]), pa.int64())], ["id", "own"])

    # Texts stay where they are read; only the sets of those in a pair are shuffled.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    own = texts.mapInArrow(sets, "id long, own array<long>")
    left, right = own.select(F.col("id").alias("a"), F.col("own").alias("left")), own.select(F.col("id").alias("b"), F.col("own").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    alike = 100 * common >= percent * (F.size("left") + F.size("right") - common)
    return pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").where(alike).select(*pairs.columns)


def stored(rows: DataFrame, counted: Column) -> tuple[DataFrame, int]:
    """The rows, written to the checkpoint folder, and how many of them meet a condition, counted on the way."""
    seen = Observation()
    kept = materialize(rows.observe(seen, F.count_if(counted).alias("n")))
    return kept, seen.get["n"]


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ids of the links between ``a`` and ``b``, and the smallest id that each one reaches."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    least = np.arange(len(ids))
    while len(a):
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least != (further := least[least])).any():
            least = further
        open_ = least[a] != least[b]
        a, b = a[open_], b[open_]
    return ids, ids[least]


def joined_up(links: DataFrame, tasks: int, held: int) -> DataFrame:
    """``id`` and ``component``, the smallest id that it reaches by links held by a task at one time; ids may come from several tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, count = [], [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, least_reachable(np.concatenate(a), np.concatenate(b)))], ["id", "component"])

        for batch in batches:
            if count and count + batch.num_rows > held:
                yield flush()
                a, b, count = [], [], 0
            a.append(batch.column("a").to_numpy())
            b.append(batch.column("b").to_numpy())
            count += batch.num_rows
        if count:
            yield flush()

    return links.select("a", "b").coalesce(tasks).mapInArrow(run, "id long, component long")


def components(links: DataFrame, count: int, held: int = LINKS_HELD) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked entry; ``links`` are ``count`` pairs ``a`` and ``b``.

    Tasks first join up the links that they hold, at most ``held`` at a time. If
    one task can hold all, that is the result. Otherwise rounds over all tasks
    follow: each takes the smallest component among an entry's neighbours and
    then that component's own component, so long chains shrink by more than half.
    """
    parts = materialize(joined_up(links, -(-count // held), held))
    if count <= held:
        return parts
    links = parts.select(F.col("id").alias("a"), F.col("component").alias("b"))
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    known = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "id"))
    while True:
        near = both.join(known.withColumnRenamed("id", "b").hint("merge"), "b").groupBy("a").agg(F.min("component").alias("near")).withColumnRenamed("a", "id")
        lower = known.join(near.hint("merge"), "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        jump = known.select(F.col("id").alias("to"), F.col("component").alias("further"))
        moved = lower.join(jump.hint("merge"), "to", "left").select("id", "old", F.least("to", "further").alias("component"))
        known, changes = stored(moved, F.col("old") != F.col("component"))
        known = known.select("id", "component")
        if not changes:
            return known


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """The group of near copies that every text belongs to.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id of the
    group. Null and empty texts have no shingles and are alone. Ids are unique
    integers; other columns are not read.
    """
    signed = materialize(signatures(docs, id_col, text_col).withColumn("piece", F.pmod(F.xxhash64("id"), F.lit(PIECES))))
    alone = signed.where("digest is null").select("id", "n_shingles", F.col("id").alias("component"))
    signed = signed.where("digest is not null")
    entries = materialize(signed.groupBy("digest").agg(F.min("id").alias("id")))
    places = materialize(crowded_places(signed))
    sketches = materialize(signed.select("id", "sketch").join(entries.select("id").hint("merge"), "id", "left_semi"))
    known = well_known(places.join(entries.select("id").hint("merge"), "id", "left_semi"))
    groups = materialize(entries.select("id", F.col("id").alias("component")).join(known.hint("merge"), "id", "left").na.fill(0, ["known"]))
    done, turn = None, 0
    while True:
        # One tree and the leads join most of a large group with few pairs for each text; the others add what they missed.
        trees, ahead = (1, 1) if not turn else (TREES, AHEAD)
        # What a group has joined already counts once, so the next round has other leads. A hash tells equals apart.
        sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
        rank = F.shiftleft((F.col("known") * 16 / F.col("size")).cast("long"), 20) + F.xxhash64("id").bitwiseAND(F.lit((1 << 20) - 1))
        # Only the first copy of a text has a group, so the others drop out here.
        ranked = groups.join(sizes.hint("merge"), "component").select("id", "component", rank.alias("rank"))
        placed = materialize(places.join(ranked.hint("merge"), "id"))
        pairs = neighbours(placed.where(F.col("tree") < trees), ahead, percent, hubs=not turn).unionByName(led_pairs(placed, sketches, AHEAD, percent)).dropDuplicates(["a", "b"])
        if done is not None:
            pairs = pairs.join(done.hint("merge"), ["a", "b"], "left_anti")
        pairs, found = stored(pairs, F.lit(True))
        turn += 1
        if not found:
            if turn > 1:
                break
            continue
        done = pairs.select("a", "b") if done is None else done.unionByName(pairs.select("a", "b"))
        links, found = stored(linked(pairs, docs, id_col, text_col, percent).select(F.col("in_a").alias("a"), F.col("in_b").alias("b")), F.lit(True))
        if found:
            merged = components(links, found).select(F.col("id").alias("component"), F.col("component").alias("to"))
            groups = materialize(groups.join(merged.hint("merge"), "component", "left").select("id", F.coalesce("to", "component").alias("component"), "known"))
        elif turn > 1:
            # No group changed, so another round would find the same pairs.
            break
    # Copies of one text look up its group in pieces.
    named = signed.select("digest", "piece").distinct().join(entries.join(groups.hint("merge"), "id").select("digest", "component").hint("merge"), "digest")
    grouped = signed.join(named.hint("merge"), ["digest", "piece"]).select("id", "n_shingles", "component").unionByName(alone)
    return grouped.select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"))
