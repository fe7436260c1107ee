"""Benchmark passages in training documents, found through an FM-index of each shard.

Benchmark texts are cut into windows of consecutive words. Each task indexes its documents
shard by shard and looks every window up by backward search. The alphabet of an index is
the words of the benchmark: any other word ends a run, and runs that are shorter than the
shortest window can hold no match and are left out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.phrase_index import PhraseIndex
from clickguard.llm.words import ALNUM, pieces, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD_WORDS = 1_000_000
BENCHMARK_BYTES = 32 << 20
SPANS = "array<struct<start:long,stop:long>>"
FOUND = f"n_words long, word_spans {SPANS}, char_spans {SPANS}, items array<string>"


class Windows:
    """The windows of some benchmark items over a vocabulary of word hashes."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), ALNUM)
        self.vocabulary = np.unique(words.hashes)
        codes = np.searchsorted(self.vocabulary, words.hashes) + 1
        found: dict[bytes, set[int]] = {}
        for item, (first, last) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            for at in range(first, max(first + (last > first), last - width + 1)):
                window = codes[at : min(last, at + width)]
                found.setdefault(window.tobytes(), set()).add(item)
        windows = [np.frombuffer(x, np.int64) for x in found]
        self.lengths = np.array([len(x) for x in windows], np.int64)
        self.table = np.zeros((len(windows), width), np.int64)
        for row, window in zip(self.table, windows, strict=True):
            row[width - len(window) :] = window
        self.items = [sorted({items[i][0] for i in x}) for x in found.values()]
        self.shortest = int(self.lengths.min()) if windows else width

    def runs(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code of each word (0: not in the benchmark), and which words lie in runs that are long enough."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        group = np.cumsum(np.concatenate(([0], (codes[1:] == 0) | (codes[:-1] == 0) | (text[1:] != text[:-1]))))
        return codes, (codes > 0) & (np.bincount(group)[group] >= self.shortest)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _occurrences(windows: Windows, codes: np.ndarray, text: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int, list[str]]]:
    """``(text, first word, end, items)`` of each window that occurs in the kept words of a shard."""
    fresh = np.concatenate(([True], (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)))
    at = np.arange(len(codes)) + np.cumsum(fresh)
    line = np.zeros(len(codes) + int(fresh.sum()) + 1, np.int64)
    line[at] = codes
    back = np.zeros(len(line), np.int64)
    back[at] = np.arange(len(codes))
    index = PhraseIndex(line)
    low, high = index.search(windows.table, windows.lengths)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
    for window, word in zip(which.tolist(), back[index.locate(rows)].tolist(), strict=True):
        yield int(text[word]), int(place[word]), int(place[word]) + int(windows.lengths[window]), windows.items[window]


def _search(windows: Windows, text_at: int, shard_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what is found to the last four columns, which hold what earlier blocks of items gave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total = batch.column(text_at), []
            spans, items = ([list(map(lambda s: (s["start"], s["stop"]), x or ())) for x in batch.column(-3).to_pylist()], [set(x or ()) for x in batch.column(-1).to_pylist()])
            kept: list[tuple[np.ndarray, ...]] = []

            def close() -> None:
                if kept and len(windows.items):
                    for row, start, stop, names in _occurrences(windows, *map(np.concatenate, zip(*kept, strict=True))):
                        spans[row].append((start, stop))
                        items[row].update(names)
                kept.clear()

            for begin, stop in pieces(texts):
                words = split_words(texts.slice(begin, stop - begin), ALNUM)
                total.extend(words.counts.tolist())
                if len(words.hashes) and len(windows.items):
                    text = words.text
                    codes, keep = windows.runs(words.hashes, text)
                    place = np.arange(len(text)) - words.first[text]
                    if keep.any():
                        kept.append((codes[keep], text[keep] + begin, place[keep]))
                if sum(len(x[0]) for x in kept) >= shard_words:
                    close()
            close()
            spans = [_merge(x) for x in spans]
            chars: list[list[tuple[int, int]]] = [[] for _ in spans]
            for row in (i for i, x in enumerate(spans) if x):
                edges = [m.span() for m in WORD.finditer(texts[row].as_py())]
                chars[row] = [(edges[a][0], edges[b - 1][1]) for a, b in spans[row]]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            as_spans = lambda x: pa.array([[{"start": a, "stop": b} for a, b in s] for s in x], kind)
            found = [pa.array(total, pa.int64()), as_spans(spans), as_spans(chars), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *found], batch.schema.names)

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = BENCHMARK_BYTES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Adds ``n_words``; ``word_spans`` and ``char_spans``, the merged spans to remove, counted
    in words and in characters; and ``items``, the sorted ids of the items found. Columns of
    these names are replaced. A window is ``width`` consecutive words of an item; a shorter
    item is one window. Null texts have no words, and null ids count as the empty string.

    Benchmark items go to the tasks in blocks of about ``block_bytes`` of text; documents
    pass through once for each block, so a larger benchmark takes longer, not more memory.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    own = [c for c in docs.columns if c not in ("n_words", "word_spans", "char_spans", "items")]
    found = docs.select(*own, F.lit(0).cast("long").alias("n_words"), *[F.lit(None).cast(SPANS).alias(c) for c in ("word_spans", "char_spans")], F.lit(None).cast("array<string>").alias("items"))
    schema = ", ".join([f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in found.schema.fields[:-4]] + [FOUND])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = Windows([(r.item, r.text) for r in part.collect()], width)
        found = found.mapInArrow(_search(windows, own.index("text"), shard_words), schema)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a passage), ``n_items``, ``items_sha256``
    (of the comma-joined sorted ids) and ``contaminated``."""
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark, width)
    n_hit = F.aggregate("word_spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "char_spans").withColumn("contaminated", F.col("n_hit") > 0)
