"""Reading, merging and auditing the stored label table."""

from pyspark.sql import functions as F

from clickguard.functions.times import format_time, parse_time_text
from clickguard.operators.labels import read_label_store, upsert_labels
from clickguard.plans import archive, store
from tests.compare import assert_same


def test_time_styles_match_sql(spark, odd_dir):
    assert_same(store.parse_stored_times(spark, odd_dir), odd_dir, store.PARSE_STORED_TIMES_SQL)


def test_time_styles_round_trip(spark, odd_dir):
    times = archive.event_time_styles(spark, odd_dir)
    back = times.select(
        "event_time",
        parse_time_text(F.col("sql_text")).alias("a"),
        parse_time_text(F.col("epoch_text")).alias("b"),
        parse_time_text(F.col("iso_text")).alias("c"),
    )
    assert back.where("a != event_time OR b != event_time OR c != event_time").count() == 0


def test_rendering_examples(spark):
    df = spark.createDataFrame([(1704067200,), (1704067205,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    got = [tuple(r) for r in df.select(*[format_time(F.col("t"), s) for s in ("sql", "epoch", "iso")]).collect()]
    assert got == [
        ("2024-01-01 00:00:00", "1704067200", "2024-01-01T00:00"),
        ("2024-01-01 00:00:05", "1704067205", "2024-01-01T00:00:05"),
    ]


def test_read_store_latest_write_wins(spark):
    # Made-up stored label rows for the test.
    rows = [
        ("a", "1", "2024-01-01 00:00:05", "view", "false", 1, "2024-01-02 00:00:00"),
        ("a", "1", "1704067205", "view", "true", 2, "2024-01-03 00:00:00"),
        ("b", "2", "2024-01-01T00:00", "click", "false", 1, "2024-01-02 00:00:00"),
        ("b", "2", "1704067200", "click", "true", 3, "2024-01-02 00:00:00"),
        ("c", "x", "1704067200", "click", "true", 3, "2024-01-02 00:00:00"),
        ("d", "3", "2024-02-30 00:00:00", "click", "true", 3, "2024-01-02 00:00:00"),
        ("e", "4", "1704067200", "click", "maybe", 4, "2024-01-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "ip_address string, category_id string, unix_time string, event_type string, "
                                     "is_bot string, batch_id long, written_at string").withColumn(
        "written_at", F.to_timestamp("written_at"))
    got = {r["ip"]: (r["is_bot"], r["batch_id"]) for r in read_label_store(df).collect()}
    assert got == {"a": (True, 2), "b": (True, 3), "e": (None, 4)}


def test_upsert_is_idempotent(spark, odd_dir):
    new = archive.archive_labels(spark, odd_dir)
    stored = store.read_label_store(spark, odd_dir)
    once = upsert_labels(new, stored)
    twice = upsert_labels(new, once.drop("origin"))
    a = {tuple(r) for r in once.drop("origin").collect()}
    b = {tuple(r) for r in twice.drop("origin").collect()}
    assert a == b
    assert once.where("origin = 'new'").count() == new.count()


def test_label_changes_are_real_changes(spark, odd_dir):
    ch = store.label_changes(spark, odd_dir)
    assert ch.where("old_is_bot <=> new_is_bot").count() == 0
