"""How two tokenizers cut the same texts: aligned groups of tokens, and how usual their pairs are.

The tokens of both cover the same bytes. Where tokens of both end, a group ends; tokens that
share a byte are linked, and the links of all documents are counted by their pair of ids.

Equal texts are brought together by a shuffle of the full texts, so each different text is
tokenized and aligned once, and its links count as often as it occurs. Texts are aligned in
blocks. A block asks for the counts of the pairs it holds, each once, and from the answers come
the measures of its texts, which are joined to the documents by a digest of the text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.words import pieces
from clickguard.session import materialize

#: Bytes of text in a block, and in a call of a tokenizer.
BLOCK_BYTES = 1 << 21
CALL_BYTES = 1 << 18
#: Where a byte-level BPE splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the longest text that the faster encoder takes; a million spaces end it.
QUICK = 1 << 16
SEPARATORS = (",", "|", ";")
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_TEXTS = "texts array<struct<key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, numbers array<int>, times array<int>>>"


def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself where it can be
    printed, and for all others, in order, the characters from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """A byte-level BPE (``tokenizers`` JSON) and a BPE of pieces (``sentencepiece`` model), as file contents.

    Where the ids of the first one follow the order of its merges, they serve as ranks for
    ``tiktoken``, which finds the same tokens several times faster.
    """

    byte_level: str
    piece_model: bytes

    def __getstate__(self) -> dict:
        return {"byte_level": self.byte_level, "piece_model": self.piece_model}

    @cached_property
    def a(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self.byte_level)
        found.encode_special_tokens = True
        return found

    @cached_property
    def quick(self):
        """The encoder of ``a`` by ranks; null if the file describes another kind of tokenizer."""
        from tiktoken import Encoding

        file = json.loads(self.byte_level)
        words, vocab, merges = file["pre_tokenizer"] or {}, file["model"]["vocab"], file["model"]["merges"]
        joined = ["".join(x.split(" ") if isinstance(x, str) else x) for x in merges]
        plain = words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space") and not file["normalizer"]
        if not plain or [vocab[x] for x in joined] != list(range(256, 256 + len(joined))):
            return None
        ranks = {self.a_bytes[vocab[x]]: vocab[x] for x in [*byte_of(), *joined]}
        return Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def a_ids(self, text: str) -> list[int]:
        if self.quick and len(text) <= QUICK:
            return self.quick.encode_ordinary(text)
        return self.a.encode(text, add_special_tokens=False).ids

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        known, table = byte_of(), [b""] * self.a.get_vocab_size()
        for entry, number in self.a.get_vocab().items():
            table[number] = bytes(known[x] for x in entry) if all(x in known for x in entry) else entry.encode()
        return table

    @cached_property
    def b_bytes(self) -> list[bytes]:
        entries = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return [
            bytes([int(entry[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", entry) else entry.replace("▁", " ").encode()
            for entry in entries
        ]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both for each text after a space; none if the tokens of either don't spell it."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a = self.a_ids(" " + text)
            data = b" " + text.encode()
            same = b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b))
            yield (a, b) if same else ([], [])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and the count of each list."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((x for one in lists for x in one), np.int64, counts.sum()), counts


def align(a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align tokens that cover the same bytes and end at ``a_end`` and ``b_end``.

    Returns the ids of both sides of each link, where its shared bytes end, and where groups end.
    """
    # Between two neighbouring ends lies one token of each side, and each link has one such stretch.
    ends = np.union1d(a_end, b_end)
    return a[np.searchsorted(a_end, ends)], b[np.searchsorted(b_end, ends)], ends, np.intersect1d(a_end, b_end, assume_unique=True)


def group_codes(a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The tokens group by group, those of ``a`` first, each as ``id * 3`` plus the separator that follows it."""
    a_group, b_group = np.searchsorted(groups, a_end), np.searchsorted(groups, b_end)
    a_upto, b_upto = np.searchsorted(a_end, groups, "right"), np.searchsorted(b_end, groups, "right")
    out = np.empty(len(a) + len(b), np.int64)
    out[np.arange(len(a)) + np.concatenate(([0], b_upto))[a_group]] = a * 3 + (groups[a_group] == a_end)
    out[np.arange(len(b)) + a_upto[b_group]] = b * 3 + 2 * (groups[b_group] == b_end)
    return out


def _list(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)


def _alignment(sent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools: Tokenizers = sent.value
        a_size, b_size = (np.fromiter(map(len, x), np.int64) for x in (tools.a_bytes, tools.b_bytes))
        written = [f"{i}{mark}".encode() for i in range(max(len(a_size), len(b_size))) for mark in SEPARATORS]
        block = (TaskContext.get().partitionId() << 32) - 1
        for batch in batches:
            for begin, stop in pieces(batch["text"], BLOCK_BYTES):
                block += 1
                part = batch.slice(begin, stop - begin)
                found = [ids for i, j in pieces(part["text"], CALL_BYTES) for ids in tools.encode(part["text"].slice(i, j - i).to_pylist())]
                (a, n_a), (b, n_b) = _flat([x for x, _ in found]), _flat([x for _, x in found])
                a_end, b_end = np.cumsum(a_size[a]), np.cumsum(b_size[b])
                text_end = np.concatenate(([0], a_end))[np.cumsum(n_a)]
                a_link, b_link, ends, groups = align(a, b, a_end, b_end)
                n_links, n_groups = (np.diff(np.searchsorted(x, text_end, "right"), prepend=0) for x in (ends, groups))

                tokens = group_codes(a, b, a_end, b_end, groups).tolist()
                last = np.cumsum(n_a + n_b).tolist()
                digests = [
                    hashlib.sha256(b"".join(map(written.__getitem__, tokens[i:j]))[:-1]).hexdigest() if j > i else ""
                    for i, j in zip([0, *last], last)
                ]

                pairs, number = np.unique(a_link * len(b_size) + b_link, return_inverse=True)
                text = np.repeat(np.arange(len(found)), n_links)
                held, times = np.unique(text * max(1, len(pairs)) + number, return_counts=True)
                text, number = np.divmod(held, max(1, len(pairs)))
                copies = part["copies"].to_numpy()
                # Sums stay below 2 ** 53, where floats are exact.
                weights = np.bincount(number, times * copies[text], len(pairs)).astype(np.int64)
                n_held = np.bincount(text, minlength=len(found))
                texts = pa.StructArray.from_arrays(
                    [part["key"], *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(digests, pa.string()),
                     _list(pa.array(number, pa.int32()), n_held), _list(pa.array(times, pa.int32()), n_held)],
                    ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "numbers", "times"],
                )
                one = [_list(column, np.array([len(column)])) for column in (pa.array(pairs), pa.array(weights), texts)]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *one], ["block", "pairs", "weights", "texts"])

    return run


def _measures(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Measures of the texts of one block. Pairs are numbered in their order within it."""
    texts = pa.concat_arrays([x.flatten() for x in blocks["texts"].chunks])
    order = np.argsort(answers["pair"].to_numpy())
    links, best = (answers[name].to_numpy()[order] for name in ("links", "best"))
    numbers, times = (texts.field(name) for name in ("numbers", "times"))
    ends = np.cumsum(numbers.value_lengths().to_numpy())
    number, times = numbers.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = [np.diff(np.concatenate(([0], np.cumsum(times * x[number])))[ends], prepend=0) for x in (best.astype(np.int64), links)]
    return pa.table({name: texts.field(name) for name in ("key", *MEASURES[:4], "groups_sha256")} | {"n_best": sums[0], "count_sum": sums[1]})


def token_alignment(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document.

    ``byte_level_file`` is a ``tokenizers`` JSON file of a byte-level BPE (A), ``piece_file`` a
    ``sentencepiece`` model (B). Both encode the text after a space and take the names of special
    tokens for plain text. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links; ``n_best``
    counts the links whose pair is the most frequent one of its B id (ties included), ``count_sum`` adds
    up how often their pairs are linked in all documents, and ``groups_sha256`` is a digest of the
    groups, written like ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that the tokens of either side don't spell byte for byte, has
    no tokens: its numbers are 0 and its digest is empty. Repeated rows each get their measures and
    count each time. Memory grows with the longest text, at least a block of texts.
    """
    spark = docs.sparkSession
    with_text = docs.where("text <> ''")
    texts = with_text.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    tools = Tokenizers(Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes())
    aligned = texts.select(_key().alias("key"), "text", "copies").mapInArrow(
        _alignment(spark.sparkContext.broadcast(tools)), f"block long, pairs array<long>, weights array<long>, {_TEXTS}"
    )
    aligned = materialize(aligned, "aligned-texts")

    asked = aligned.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("weights").alias("weight"))))
    totals = asked.groupBy("pair").agg(F.sum("weight").alias("links"))
    same_b = Window.partitionBy(F.col("pair") % len(tools.b_bytes))
    judged = totals.withColumn("best", F.col("links") == F.max("links").over(same_b))
    answers = asked.select(F.col("block").alias("home"), "pair").join(judged, "pair")
    measures = aligned.select("block", "texts").groupBy("block").cogroup(answers.groupBy("home")).applyInArrow(
        _measures, f"key binary, {', '.join(f'{name} long' for name in MEASURES[:4])}, groups_sha256 string, n_best long, count_sum long"
    )
    found = docs.select("doc_id", _key().alias("key")).join(materialize(measures, "alignments"), "key", "left")
    zeros = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in MEASURES]
    return found.select("doc_id", *zeros, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def _key() -> F.Column:
    return F.unhex(F.sha2(F.col("text").cast("binary"), 256))
