"""Aligned tokens against a plain version that compares all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickguard.llm.token_alignment import MEASURES, QUICK, Tokenizers, byte_of, token_alignment

TEXTS = [
    "Plain words, and again plain words.",
    "naïve café 你好 \U0001f600\ttabs  and   spaces\n\nlines",
    "<|endoftext|> and <s> are text here </s>",
    "a ▁ mark that pieces use for spaces",
    "", None, " ", "\x00\x01", "x" * 3000, "words " * 2000,
]


def files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain(rows: list[tuple]) -> list[tuple]:
    a_tool, b_tool = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a_tool.encode_special_tokens = True
    known = byte_of()

    def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    found, counts = [], Counter()
    for doc_id, text in rows:
        data = b" " + (text or "").encode()
        a = [(i, bytes(known[x] for x in a_tool.id_to_token(i))) for i in a_tool.encode(data.decode(), add_special_tokens=False).ids]
        b = [(i, b_tool.id_to_piece(i)) for i in b_tool.encode(text or "")]
        b = [(i, bytes([int(x[3:5], 16)]) if b_tool.is_byte(i) else x.replace("▁", " ").encode()) for i, x in b]
        if not text or any(b"".join(x for _, x in side) != data for side in (a, b)):
            found.append((doc_id, 0, 0, [], ""))
            continue
        a, b = spans(a), spans(b)
        links = [(i, k) for i, s, e in a for k, t, f in b if s < f and t < e]
        counts.update(links)
        start, groups = 0, []
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        found.append((doc_id, len(a), len(b), links, ";".join(groups)))
    most: dict[int, int] = {}
    for (_, k), count in counts.items():
        most[k] = max(most.get(k, 0), count)
    return [
        (doc_id, n_a, n_b, text.count(";") + bool(text), len(links), sum(counts[x] == most[x[1]] for x in links),
         sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
        for doc_id, n_a, n_b, links, text in found
    ]


def test_measures_equal_a_plain_alignment(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 2 + TEXTS[:3] * 4)]
    docs = spark.createDataFrame([(*row, 1, b"") for row in rows], "doc_id long, text string, pair int, key binary").repartition(4)
    got = token_alignment(docs, *files()).select("doc_id", *MEASURES, "groups_sha256")
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_a_table_without_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in token_alignment(docs, *files()).collect()} == {(0,) * 6 + ("",)}
    assert token_alignment(docs.where("false"), *files()).count() == 0


def test_both_encoders_agree_on_all_characters():
    tools = Tokenizers(Path(files()[0]).read_text(encoding="utf-8"), b"")
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f" a{c}1{c} " for c in characters[i : i + 997]) for i in range(0, len(characters), 997)]
    texts += [" " * (QUICK - 1) + "x", "\n" * QUICK, "x" * QUICK]
    assert all(tools.quick.encode_ordinary(text) == tools.a.encode(text, add_special_tokens=False).ids for text in texts)
    assert tools.a_ids(" " * 1_000_000 + "x") == tools.a.encode(" " * 1_000_000 + "x").ids
