"""Rule measurements against plain Python; surrogates by their promises."""

from __future__ import annotations

import random
import re
import string

import pytest

from clickguard.llm.pseudonyms import canonical, pseudonymised, redrawn
from clickguard.llm.quality import POLICIES, ablations, judged, ledger
from pyspark.sql import functions as F


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_ledger_matches_plain_python(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n ", "a b c d e a b c d e", "a a a a a a a a", "x\ny\nx\n \n \nx", "Ünï #* cødé x \x0b <y>"]
    texts += [" ".join(rnd.choices("abc", k=rnd.randrange(60))).replace("a b", "a\nb") for _ in range(60)]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = judged(df).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == dict(enumerate(map(measured, texts)))
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    effect = {r.rule: (r.failing, r.only_this) for r in ablations(ledger(df), "v1").collect()}
    assert set(effect) == set(POLICIES["v1"])
    assert effect["few_words"][0] == sum(r.n_words < 10 for r in rows)
    assert judged(df.limit(0)).count() == 0


#: Made-up people and numbers.
LETTER = (
    "Dear Mrs Smith, write to jane.doe7@mail.example.com or +1 (017) 555-7713. MR. SMITH uses 10.20.30.40, "
    "card 4952 9359 0025 3052; ask Señora Smith or г-жа Петрова. Call +1 017 555 7713."
)


def test_surrogates_keep_type_format_and_coreference(spark):
    df = spark.createDataFrame([(1, LETTER, "x"), (2, "Mail Jane.Doe7@mail.example.com", "y"), (3, None, None), (4, "No data.", "z"), (5, "", "")], "doc_id long, text string, n_entities string")
    got = {r.doc_id: (r.text, r.n_entities) for r in pseudonymised(df, "test key").collect()}
    text, n = got[1]
    assert n == 9 - ("MR." in LETTER)
    for secret in ("Smith", "jane.doe7", "555-7713", "555 7713", "10.20.30.40", "4952 9359", "Петрова"):
        assert secret not in text
    assert re.search(r"Dear Mrs [A-Z][a-z]+rena, write to [a-z]{4}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com or \+1 \(\d{3}\) \d{3}-\d{4}\.", text)
    assert re.search(r"card \d{4} \d{4} \d{4} \d{4};.*г-жа [А-Я][а-я]+ова\.", text)
    assert re.findall(r"to (\S+@\S+)", text)[0] == got[2][0].split()[1].lower()
    first, second = re.findall(r"\+1 ([() \d-]+)", text)
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second)
    assert got[3] == (None, 0) and got[4] == ("No data.", 0) and got[5] == ("", 0)


def test_all_parts_of_a_name_are_replaced(spark):
    """Made-up people."""
    text = "Mrs Anna Schmidt met Ms Smith-Jones, Mr O'Brien and Mr. J. Miller. Mrs Schmidt, Frau Jones and Miss Anna left; Mr Miller Mrs Smith stayed. Sir I am"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = pseudonymised(df, "test key").first()
    assert row.n_entities == 9
    assert not re.search("Anna|Schmidt|Smith|Jones|Brien|Miller", row.text)
    new = r"([A-Z][a-z]+)"
    form = f"Mrs {new} {new} met Ms {new}-{new}, Mr {new}'{new} and Mr. {new}. {new}. Mrs {new}, Frau {new} and Miss {new} left; Mr {new} Mrs {new} stayed. Sir I am"
    anna, schmidt, smith, jones, _, _, _, miller, *again = re.fullmatch(form, row.text).groups()
    assert again == [schmidt, jones, anna, miller, smith]


def test_taken_surrogates_are_drawn_again(spark):
    """Made-up numbers of four digits: some of 400 draw the same digits, or those of another."""
    rows = [(f"+1 {i:04d}",) for i in range(400)]
    values = spark.createDataFrame(rows, "value string")
    again = {r.entity: r.attempt for r in redrawn(values, "k").collect()}
    assert again and min(again.values()) > 0
    docs = values.select(F.monotonically_increasing_id().alias("doc_id"), F.concat(F.lit("Call "), "value").alias("text"))
    new = [r.text for r in pseudonymised(docs, "k").collect()]
    assert len(set(new)) == len(rows)
    assert not {x.removeprefix("Call ") for x in new} & {r[0] for r in rows}
    assert values.select(canonical(F.col("value"))).distinct().count() == len(rows)


@pytest.mark.parametrize("text", ["Mr " + "Ab " * 100_000, "Mr A" + "b" * 100_000, "x@y" + ".de" * 100_000])
def test_values_of_any_length_are_replaced(spark, text):
    # Made-up personal data for the test.
    row = pseudonymised(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    assert row.n_entities == 1 and row.text != text


def test_a_format_is_widened_when_its_surrogates_run_out(spark):
    # Made-up addresses for the test: all that have one letter on each side.
    texts = [f"{a}@{b}.de" for a in string.ascii_lowercase for b in string.ascii_lowercase]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    new = [row.text for row in pseudonymised(docs, "key").collect()]
    assert len(set(new)) == len(texts) and not set(new) & set(texts)
    assert pseudonymised(docs.where("false"), "key").count() == 0
