"""What the language model learns from, and what it rejects."""

from __future__ import annotations

import random

import pyarrow as pa

from clickguard.llm import language


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    """Made-up texts; nearly all rows of one language are copies."""
    rows = [("always the same", "xx")] * 5_000 + [(f"text {i}", "xx") for i in range(10)] + [(f"other {i}", "yy") for i in range(20)]
    monkeypatch.setattr(language, "train", lambda texts, labels, settings: sorted(zip(texts, labels, strict=True)))
    assert language.fit(spark.createDataFrame(rows, "text string, lang string")) == sorted(set(rows))


def test_texts_in_an_unlearned_language_are_rejected():
    """Made-up languages; the unlearned one has words like those of both others."""
    rnd = random.Random(3)
    words = {"xx": [f"{a}ka{b}" for a in "bdg" for b in "aeiou"], "yy": [f"{a}sch{b}" for a in "lmn" for b in "aeiou"]}
    words["zz"] = [f"{a}ka{b}" for a in "lmn" for b in "aeiou"] + [f"{a}ort{b}" for a in "bdg" for b in "aeiou"]
    make = lambda lang, n: [" ".join(rnd.choices(words[lang], k=60)) for _ in range(n)]
    model = language.train([t for pair in zip(make("xx", 200), make("yy", 200), strict=True) for t in pair], ["xx", "yy"] * 200)
    rejected = lambda texts: (model.predict(pa.array(texts))[1] < model.least_score).mean()
    assert rejected(make("zz", 200)) > 0.9
    assert rejected(make("xx", 200) + make("yy", 200)) < 0.01
