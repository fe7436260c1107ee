"""Near-copies of documents, found by an inverted join on MinHash coordinates.

A text is its set of distinct word shingles. Texts with equal sets are one class from the
start. A class is posted under its (coordinate, value) pairs, and two classes are
candidates when enough coordinates collide. Two rules keep this linear:

- **Prefix merging.** A pair with at least ``needed`` of ``coordinates`` collisions shares
  one of the ``coordinates - needed + 1`` rarest pairs of either class, so only those are
  posted; lists of values that very many texts hold are skipped, and nothing is lost.
- **Trees in place of pairs.** A posting list returns a spanning tree of each group of
  candidates, never all pairs. The trees make families, which hold every link between
  their texts; each text's full set then goes to its family once, is compared exactly, and
  again only trees come back.

Lists and families of more than ``block`` members are compared as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.components import components
from clickguard.llm.words import mix, pieces, split_words
from clickguard.session import materialize

#: Collisions that a pair needs, as standard deviations below those expected at the threshold.
MARGIN = 4.2
BLOCK = 4_096
FILTER_BITS = 1 << 26


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; a shorter text is one shingle as a whole."""
    for begin, stop in pieces(texts):
        words = split_words(texts.slice(begin, stop - begin))
        whole = words.hashes
        rolled = whole[: max(0, len(whole) - width + 1)]
        for k in range(1, width):
            rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + whole[k : k + len(rolled)])
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            if last - first >= width:
                found = np.sort(rolled[first : last - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif last > first:
                short = whole[first : first + 1]
                for k in range(first + 1, last):
                    short = mix(short * np.uint64(0x9E3779B97F4A7C15) + whole[k])
                yield short
            else:
                yield whole[:0]


def _signatures(width: int, coordinates: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(7)
        flip, spread = random.integers(0, 1 << 63, (2, coordinates), dtype=np.uint64)
        spread = spread * np.uint64(2) + np.uint64(1)
        place = mix(np.arange(coordinates, dtype=np.uint64))
        for batch in batches:
            size, key, values = [], [], []
            for found in shingle_sets(batch.column(1), width):
                size.append(len(found))
                key.append(np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(found))]).tobytes())
                least = np.full(coordinates, np.iinfo(np.uint64).max)
                for part in range(0, len(found), 4_096):
                    least = np.minimum(least, ((found[part : part + 4_096, None] ^ flip) * spread).min(axis=0))
                values.append(mix(least ^ place).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(key, pa.binary()), pa.array(values, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([x.tobytes() for x in shingle_sets(batch.column(3), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], ["bucket", "members", "rep", "body"])

    return run


def _trees(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges of a spanning tree of each group of linked members. ``near(i, others)`` tells
    which of the others are linked with ``i``; members already reached are not asked for again."""
    rest = np.arange(count)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            linked = near(at, rest)
            for other in rest[linked].tolist():
                yield at, other
                reached.append(other)
            rest = rest[~linked]


def _alike(bodies: list[bytes], needed: int) -> Callable[[int, np.ndarray], np.ndarray]:
    table = np.frombuffer(b"".join(bodies), np.uint16).reshape(len(bodies), -1)
    return lambda i, others: (table[others] == table[i]).sum(axis=1) >= needed


def _overlapping(bodies: list[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Exact: 100 * intersection >= percent * union of full sets."""
    size = np.array([len(x) // 8 for x in bodies])
    start = np.cumsum(size) - size
    known, codes = np.unique(np.frombuffer(b"".join(bodies), np.uint64), return_inverse=True)
    marked = np.zeros(len(known), bool)
    held: list[np.ndarray] = [np.arange(len(bodies)), codes, start]

    def near(i: int, others: np.ndarray) -> np.ndarray:
        members, flat, begins = held
        if len(others) * 2 < len(members):  # keep only what is still asked for
            lengths = size[others]
            begins = np.cumsum(lengths) - lengths
            flat = codes[np.repeat(start[others] - begins, lengths) + np.arange(lengths.sum())]
            held[:] = members, flat, begins = others, flat, begins
        own = codes[start[i] : start[i] + size[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat], begins, dtype=np.int64)[np.searchsorted(members, others)]
        marked[own] = False
        return 100 * shared >= percent * (size[i] + size[others] - shared)

    return near


def _grouped_trees(near: Callable, level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Trees of each run of rows with equal ``(bucket, part)``; rows come sorted by these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, reps, bodies = None, [], []

        def close() -> Iterator[tuple[int, int]]:
            if len(reps) > 1:
                for i, j in _trees(len(reps), near(bodies, level)):
                    yield reps[i], reps[j]

        edges: list[tuple[int, int]] = []
        for batch in batches:
            for bucket, part, rep, body in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                if (bucket, part) != last:
                    edges.extend(close())
                    last, reps, bodies = (bucket, part), [], []
                reps.append(rep)
                bodies.append(body)
            if len(edges) > 10_000:
                yield _edge_batch(edges)
                edges = []
        edges.extend(close())
        yield _edge_batch(edges)

    return run


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])


def _compare(rows: DataFrame, near: Callable, level: int, block: int) -> DataFrame:
    """Edges ``(a, b)`` within each bucket of ``rows (bucket, members, rep, body)``.

    A bucket of more than ``block`` members is cut by a hash into blocks, and each pair of
    blocks is compared by itself, so that no task holds more than about two blocks."""
    cut = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("cut")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cut") - 1))
    dealt = (
        rows.withColumn("cut", cut)
        .withColumn("own", own)
        .withColumn("other", other)
        .where("cut = 1 or own <> other")
        .select("bucket", (F.least("own", "other") * F.col("cut") + F.greatest("own", "other")).alias("part"), "rep", "body")
    )
    dealt = dealt.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "rep")
    return dealt.mapInArrow(_grouped_trees(near, level), "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, coordinates: int = 32, block: int = BLOCK) -> DataFrame:
    """Groups of near-copies: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, confirmed on the full sets. ``component_id`` is the least ``doc_id``
    that is reachable over links; the document that has it is the one to keep.

    Null and empty texts, and texts without a word, have no shingles and are linked with
    nothing. A null ``doc_id`` is never linked, has no component and is kept. Rows that
    repeat a ``doc_id`` each return. Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    needed = max(1, int(coordinates * percent / 100 - MARGIN * (coordinates * percent * (100 - percent)) ** 0.5 / 100))
    signed = rows.mapInArrow(_signatures(shingle, coordinates), "doc_id long, n_shingles long, set_key binary, signature binary")
    signed = materialize(signed, "signatures")
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_key")
    classes = materialize(classes.agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "classes")

    families = components(_candidates(classes, coordinates, needed, block))
    families = materialize(families.unionAll(families.select("component", "component").distinct()), "families")
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    families = families.join(sizes, "component").withColumnRenamed("node", "doc_id")
    texts = _likely(rows, families.select("doc_id")).join(families, "doc_id").select(F.col("component").alias("bucket"), "members", F.col("doc_id").alias("rep"), "text")
    sets = texts.mapInArrow(_sets(shingle), "bucket long, members long, rep long, body binary")
    linked = components(_compare(sets, _overlapping, percent, block))

    firsts = classes.join(linked, F.col("rep") == F.col("node"), "left")
    firsts = firsts.select("n_shingles", "set_key", F.coalesce("component", "rep").alias("component_id"))
    found = signed.drop("signature").join(firsts, ["n_shingles", "set_key"], "left")
    found = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` may be among ``ids``, so that few other texts are shuffled.

    Ids are hashed to ``FILTER_BITS`` bits, in bitmaps of 2^15: a table of 8 MB at most, for
    any number of ids. No wanted row is lost; the join that follows is exact."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    place = bit % (1 << 15)
    bitmaps = ids.groupBy(F.floor(bit / (1 << 15)).alias("_map")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_map", F.floor(bit / (1 << 15))).join(F.broadcast(bitmaps), "_map")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def _candidates(classes: DataFrame, coordinates: int, needed: int, block: int) -> DataFrame:
    """Edges between classes with at least ``needed`` equal coordinates, as trees."""
    tokens = F.array(*[F.xxhash64(F.substring("signature", 8 * k + 1, 8)) for k in range(coordinates)])
    posted = classes.select("rep", F.explode(tokens).alias("bucket"))
    sizes = posted.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    sizes = materialize(sizes, "posting-sizes")
    # Values that no other class has are the rarest; the prefix holds them first.
    shared = posted.join(sizes, "bucket").groupBy("rep")
    shared = shared.agg(F.sort_array(F.collect_list(F.struct("members", "bucket"))).alias("lists"))
    prefix = shared.where(F.size("lists") >= needed).select(
        "rep", F.explode(F.slice("lists", F.lit(1), F.size("lists") - needed + 1)).alias("list")
    )
    # To count collisions, two bytes of each coordinate are enough; links are confirmed later.
    short = F.concat(*[F.substring("signature", 8 * k + 1, 2) for k in range(coordinates)])
    rows = prefix.select("list.bucket", "list.members", "rep").join(classes.select("rep", short.alias("body")), "rep")
    return _compare(rows.select("bucket", "members", "rep", "body"), _alike, needed, block)
