"""Each stage's decision, and the pipeline as a whole, on small tables."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline as pipeline
from clickguard.session import materialize


def documents():
    """Made-up texts in two invented languages, with copies, benchmark passages and odd rows."""
    rnd = random.Random(9)
    words = {"xx": [f"{a}ka{b}" for a in "bdg" for b in "aeiou"], "yy": [f"{a}sch{b}ß" for a in "lmn" for b in "aeiou"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=60)), k, f"s{i % 3}") for i, k in enumerate(["xx", "yy"] * 40)]
    copy = rows[3][1]
    rows += [(100 + i, copy, "yy", "copies") for i in range(20)] + [(None, copy, None, None), (5, rows[5][1], "yy", "s2")]
    passage = " ".join(rnd.choices(words["xx"], k=30))
    rows += [(200, f"{rows[0][1]} {passage}", "xx", "s0"), (201, None, None, "s1"), (202, "12 34", "xx", None), (203, "", None, None)]
    return rows, passage


def test_stages(spark, tmp_path):
    rows, passage = documents()
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, lang string, source string, slot int, items string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    kept, docs = [], df
    for name, stage in pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        kept.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str))
        assert docs.columns == df.columns or name == "shards"
    assert not {201, 202, 203} & set(kept[0]) and len(kept[0]) == len(rows) - 3
    assert kept[1] == sorted([*range(80), 200], key=str) or len(kept[1]) == 81
    assert set(kept[1]) - set(kept[2]) == {200}
    assert kept[2] == kept[3] == kept[4]
    slots = defaultdict(list)
    for r in docs.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert pipeline.run(spark, str(tmp_path)).count() == len(kept[4])


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0


def test_different_texts_under_one_id_both_stay(spark, tmp_path):
    texts = [" ".join(random.Random(i).choices(["red", "green", "blue", "grey", "pink"], k=40)) for i in range(3)]
    spark.createDataFrame([(1, texts[0]), (1, texts[1]), (2, texts[2]), (2, texts[2])], "doc_id long, text string").write.parquet(f"{tmp_path}/d")
    kept = pipeline.one_of_each(spark, spark.read.parquet(f"{tmp_path}/d"), "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
