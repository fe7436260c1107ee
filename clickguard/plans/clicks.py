"""What the clicks of the raw feed are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators.clicks import matched_clicks, settled_clicks
from clickguard.operators.labels import key_labels
from clickguard.operators.tables import replace_table
from clickguard.plans.raw import raw_events
from clickguard.session import fresh_dir, materialize
from clickguard.streaming.jobs import read_ingested, run_ingest
from clickguard.streaming.sources import record_stream


def viewed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click of the stream with the views of the ten minutes before it.

    The stream stores typed events; views and clicks meet when the result is read. So a view
    counts however late it arrives, and no order or split of the feed changes a row.
    """
    sink = run_ingest(spark, record_stream(spark, data_dir), fresh_dir(spark, "viewed-clicks"))
    return matched_clicks(read_ingested(spark, sink))


def settle(events: DataFrame, folder: str) -> DataFrame:
    """Settle the clicks among ``events``: counts per day and category.

    The billable clicks are written as the next version of the table in ``folder``, one row each,
    so a repeated run replaces them.
    """
    settled = materialize(settled_clicks(events, key_labels(events)), "settled-clicks")
    replace_table(settled.where("status = 'billable'").select("ip", "category_id", "event_time"), folder)
    of = {name: F.count_if(F.col("status") == name).alias(name) for name in ("bot", "unviewed", "billable")}
    return settled.groupBy(F.to_date("event_time").alias("day"), "category_id").agg(
        F.sum("copies").alias("clicks"), F.sum(F.col("copies") - 1).alias("repeated"), *of.values()
    )


def settle_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and category: clicks, and how many are repeated, from bots, without a view, or billable."""
    events = materialize(raw_events(spark, data_dir), "click-events")
    return settle(events, fresh_dir(spark, "billable-clicks"))
