"""Streaming detectors and ingest.

``ingest_raw_records``   typed events and a quarantine, per micro-batch.
``CountingSink``         band and arrival detectors: group counts per batch,
                         verdicts and labels resolved on read, so a group that
                         spans batches is judged on all its events and the
                         result does not depend on how the feed is batched.
``RulesSink``            the rules detector as a watermarked, update-mode
                         window aggregation that re-emits a window with its
                         member keys whenever it changes; labels are upserted
                         per (event key, window), the latest emission winning.

Every stream runs with a checkpoint (resume after a stop) and writes each
micro-batch to its own ``batch_id=<n>`` folder with overwrite (a replayed batch
leaves no duplicates). Batch times and blocklist clocks come from record
columns, never from the processing clock, so replays give the same tables.
"""

from __future__ import annotations

from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.config import DEFAULT, BandSpec, RuleSet
from clickguard.operators.blocklist import merge_entries, within_entries
from clickguard.operators.metrics import classify, streaming_window_metrics
from clickguard.operators.parse import EVENT_COLUMNS, parse_records, parse_to_store, rejected_records, valid_events
from clickguard.operators.windows import band_filter, with_windows
from clickguard.schema import EVENT_KEY, PARSED_EVENT, REJECT
from clickguard.session import fresh_dir
from clickguard.streaming.sources import record_stream
from clickguard.streaming.store import read_batches, write_batch


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: State partitions for each core, and the fewest that a stream is cut down to.
PER_CORE, FEWEST = 2, 16


@contextmanager
def few_state_partitions(spark: SparkSession):
    """Streams with state that start in here keep it in a few partitions for each core.

    Every micro-batch writes files for each state partition, even for those without new rows. With
    Spark's 200 partitions this takes longer than the aggregation. A lower setting stays as it is,
    and a resumed stream keeps the number from its checkpoint.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), max(FEWEST, PER_CORE * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def start(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append", every: str | None = None, stateful: bool = False):
    """Start a stream into ``sink`` (a foreachBatch callable) with a checkpoint.

    ``every`` (for example ``"2 seconds"``) runs micro-batches on a processing-time
    trigger until stopped; without it the stream processes what is available and
    stops. Either way it resumes from ``checkpoint``. ``stateful`` streams get ``few_state_partitions``.
    """
    writer = stream.writeStream.foreachBatch(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    with few_state_partitions(stream.sparkSession) if stateful else nullcontext():
        query = writer.start()
    return query


def run_available(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append", stateful: bool = False) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    start(stream, sink, checkpoint, output_mode, stateful=stateful).awaitTermination()


def fan_out(*sinks):
    """One foreachBatch callable feeding several sinks: the batch is computed once
    (persisted) and released when all sinks are done, even if one fails."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return each


# ---------------------------------------------------------------- ingest


@dataclass
class IngestSink:
    """Typed events to ``events/`` and rejects with their reason to ``quarantine/``."""

    out_dir: str

    @property
    def events(self) -> str:
        return f"{self.out_dir}/events"

    @property
    def quarantine(self) -> str:
        return f"{self.out_dir}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_to_store(batch).persist()
        try:
            write_batch(valid_events(parsed), self.events, batch_id)
            write_batch(rejected_records(parsed), self.quarantine, batch_id)
        finally:
            parsed.unpersist()


def run_ingest(spark: SparkSession, source: DataFrame, out_dir: str) -> IngestSink:
    sink = IngestSink(out_dir)
    run_available(source, sink, f"{out_dir}/_checkpoint")
    return sink


def read_ingested(spark: SparkSession, sink: IngestSink) -> DataFrame:
    return read_batches(spark, sink.events, PARSED_EVENT).drop("batch_id")


def read_quarantine(spark: SparkSession, sink: IngestSink) -> DataFrame:
    return read_batches(spark, sink.quarantine, REJECT).drop("batch_id")


# ---------------------------------------------------------------- band and arrival detectors

_GROUP_ROW = {
    "arrival": T.StructType(
        [
            T.StructField("ip", T.StringType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("category_id", T.IntegerType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("event_type", T.StringType()),
        ]
    ),
    "band": T.StructType(
        [
            T.StructField("batch_time", T.TimestampType()),
            T.StructField("ip", T.StringType()),
            T.StructField("category_id", T.IntegerType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("event_type", T.StringType()),
        ]
    ),
}
_GROUP_COLS = {"arrival": ["ip", "window_start"], "band": ["batch_time", "ip"]}


@dataclass
class CountingSink:
    """Band (``kind="band"``) or arrival (``kind="arrival"``) detector on a stream.

    Per batch: rejects to ``quarantine/``, the distinct event keys of each group
    to ``events/`` (labels and blocklist hits need keys, not repeats), the
    batch's count per group to ``counts/``, and blocklist entries for groups
    whose total so far is over the limit to ``blocklist/``. ``band`` defaults to
    the rule set's band.
    """

    out_dir: str
    kind: str = "arrival"
    rules: RuleSet = DEFAULT
    band: BandSpec | None = None

    def __post_init__(self) -> None:
        if self.kind not in _GROUP_COLS:
            raise ValueError("kind must be 'arrival' or 'band'")
        if self.band is None:
            self.band = self.rules.band

    @property
    def group_cols(self) -> list[str]:
        return _GROUP_COLS[self.kind]

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def group_rows(self, events: DataFrame) -> DataFrame:
        if self.kind == "arrival":
            rows = with_windows(events, self.rules.arrival.as_window(), "arrival_time")
        else:
            rows = band_filter(events, self.band)
        return rows.select(*[f.name for f in _GROUP_ROW[self.kind].fields])

    def factor(self) -> int:
        return 2 if (self.kind == "band" and self.band.double_count) else 1

    def flagged(self, counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*self.group_cols).agg(F.sum("events").alias("events"))
        return totals.where(F.col("events") * F.lit(self.factor()) > F.lit(self.rules.limits.max_events))

    @property
    def time_col(self) -> str:
        return "window_start" if self.kind == "arrival" else "batch_time"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_to_store(batch).persist()
        try:
            write_batch(rejected_records(parsed), self.path("quarantine"), batch_id)
            rows = self.group_rows(valid_events(parsed))
            write_batch(rows.distinct(), self.path("events"), batch_id)
            counts = rows.groupBy(*self.group_cols).agg(F.count(F.lit(1)).alias("events"))
            write_batch(counts, self.path("counts"), batch_id)
        finally:
            parsed.unpersist()
        stored_counts = read_batches(spark, self.path("counts"), self._count_schema(), upto=batch_id)
        touched = stored_counts.where(F.col("batch_id") == F.lit(batch_id)).select(*self.group_cols)
        span = touched.agg(F.min(self.time_col).alias("lo"), F.max(self.time_col).alias("hi")).first()
        if span["lo"] is None:
            write_batch(spark.createDataFrame([], _ENTRY), self.path("blocklist"), batch_id)
            return
        # Only groups of this batch's time span can change; the range filter reaches
        # the Parquet scan, whose file statistics skip folders of other times.
        in_span = F.col(self.time_col).between(F.lit(span["lo"]), F.lit(span["hi"]))
        so_far = stored_counts.where(in_span).join(touched, self.group_cols, "left_semi")
        flagged_groups = self.flagged(so_far).select(*self.group_cols)
        events = read_batches(spark, self.path("events"), _GROUP_ROW[self.kind], upto=batch_id).where(in_span)
        hits = events.join(flagged_groups, self.group_cols, "left_semi").select(
            "ip", F.col("event_time").alias("t")
        )
        existing = read_batches(spark, self.path("blocklist"), _ENTRY, before=batch_id).drop("batch_id")
        new = merge_entries(hits, existing, self.rules.block).where("is_new").drop("is_new")
        write_batch(new, self.path("blocklist"), batch_id)

    def _count_schema(self) -> T.StructType:
        fields = [f for f in _GROUP_ROW[self.kind].fields if f.name in self.group_cols]
        return T.StructType(fields + [T.StructField("events", T.LongType())])

    def labels(self, spark: SparkSession) -> DataFrame:
        """The label table: every kept event key, a bot when any of its groups is over the limit."""
        events = read_batches(spark, self.path("events"), _GROUP_ROW[self.kind]).drop("batch_id")
        counts = read_batches(spark, self.path("counts"), self._count_schema())
        judged = self.flagged(counts).select(*self.group_cols, F.lit(True).alias("_flag"))
        joined = events.join(judged, self.group_cols, "left")
        return joined.groupBy(*EVENT_KEY).agg(
            F.coalesce(F.bool_or("_flag"), F.lit(False)).alias("is_bot")
        ).select(*EVENT_KEY, "is_bot")

    def blocklist(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path("blocklist"), _ENTRY)


_ENTRY = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("blocked_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)


def run_counting(spark: SparkSession, source: DataFrame, out_dir: str, kind: str) -> CountingSink:
    sink = CountingSink(out_dir, kind)
    run_available(source, sink, f"{out_dir}/_checkpoint")
    return sink


# ---------------------------------------------------------------- rules detector

_MEMBER = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
    ]
)
_VERDICT = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("amount", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("categories", T.IntegerType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("last_arrival", T.TimestampType()),
        T.StructField("members", T.ArrayType(_MEMBER)),
    ]
)
_LABEL_ROW = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("is_bot", T.BooleanType()),
    ]
)
_STREAM_ENTRY = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("blocked_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)


def running_verdicts(events: DataFrame, rules: RuleSet = DEFAULT, full_members: bool = True) -> DataFrame:
    """Watermarked window verdicts of a stream of events, with members and the
    latest arrival time; meant for update mode, which re-emits a window whenever
    it changes until the watermark closes it.

    ``full_members`` keeps every member event (repeats included), as the window
    listing shows them. Labelling needs only the distinct event keys of a window,
    whose number is bounded by the window length times the categories and types,
    however much traffic a hot IP sends; ``full_members=False`` keeps just those.
    """
    marked = events.withWatermark("event_time", rules.windows.watermark)
    member = F.struct("event_time", "category_id", "event_type")
    collect = F.collect_list(member) if full_members else F.collect_set(member)
    agg = streaming_window_metrics(
        marked,
        rules.windows,
        extra=[F.max("arrival_time").alias("last_arrival"), collect.alias("members")],
    )
    return classify(agg, rules.limits, with_flags=False).select(*[f.name for f in _VERDICT.fields])


@dataclass
class RulesSink:
    """Per emitted batch of window verdicts: the verdicts (``verdicts/``), one
    label row per (member event, window) (``labels/``), and blocklist entries
    (``blocklist/``) for flagged IPs that hold no live entry at the batch clock,
    which is the latest arrival time among the batch's windows."""

    out_dir: str
    rules: RuleSet = DEFAULT

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            write_batch(batch, self.path("verdicts"), batch_id)
            rows = batch.select("ip", "window_end", "is_bot", F.inline("members"))
            write_batch(rows.select(*[f.name for f in _LABEL_ROW.fields]), self.path("labels"), batch_id)
            clock = batch.agg(F.max("last_arrival").alias("clock")).first()["clock"]
            if clock is None:
                return
            ttl = F.make_interval(secs=F.lit(self.rules.block.ttl_s))
            flagged = rows.where("is_bot").groupBy("ip").agg(F.min("event_time").alias("event_time"))
            candidates = flagged.withColumn("blocked_at", F.lit(clock).cast("timestamp"))
            live = F.col("expires_at") > F.lit(clock).cast("timestamp")
            existing = read_batches(spark, self.path("blocklist"), _STREAM_ENTRY, before=batch_id).where(live)
            fresh = within_entries(candidates, existing.select("ip", "blocked_at", "expires_at"),
                                   "blocked_at", "left_anti")
            entries = fresh.select("ip", "event_time", "blocked_at", (F.col("blocked_at") + ttl).alias("expires_at"))
            write_batch(entries, self.path("blocklist"), batch_id)
        finally:
            batch.unpersist()

    def verdicts(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path("verdicts"), _VERDICT)

    def labels(self, spark: SparkSession) -> DataFrame:
        """Per (event, window) the latest emission wins; an event is a bot when any window says so."""
        rows = read_batches(spark, self.path("labels"), _LABEL_ROW)
        latest = rows.groupBy(*EVENT_KEY, "window_end").agg(
            F.max_by("is_bot", "batch_id").alias("is_bot")
        )
        return latest.groupBy(*EVENT_KEY).agg(F.bool_or("is_bot").alias("is_bot"))

    def blocklist(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path("blocklist"), _STREAM_ENTRY)


def run_rules(
    spark: SparkSession, source: DataFrame, out_dir: str, rules: RuleSet = DEFAULT, full_members: bool = False
) -> RulesSink:
    """The rules detector on a stream of raw records. Window verdicts carry the
    distinct member keys unless ``full_members`` asks for every member event."""
    events = valid_events(parse_records(source))
    sink = RulesSink(out_dir, rules)
    run_available(running_verdicts(events, rules, full_members), sink, f"{out_dir}/_checkpoint", "update", stateful=True)
    return sink


# ---------------------------------------------------------------- queries over a data folder


def ingest_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records into typed events and a quarantine; the event folder."""
    sink = run_ingest(spark, record_stream(spark, data_dir), fresh_dir(spark, "ingest"))
    return read_ingested(spark, sink).select(*EVENT_COLUMNS)


def detect_in_band_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band detector on the raw stream; the label table after all records."""
    sink = run_counting(spark, record_stream(spark, data_dir), fresh_dir(spark, "band-stream"), "band")
    return sink.labels(spark)


def detect_by_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival detector on the raw stream; the label table after all records."""
    sink = run_counting(spark, record_stream(spark, data_dir), fresh_dir(spark, "arrival-stream"), "arrival")
    return sink.labels(spark)


def detect_by_rules_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules detector on the raw stream; the label table after all records."""
    sink = run_rules(spark, record_stream(spark, data_dir), fresh_dir(spark, "rules-stream"))
    return sink.labels(spark)


def stream_window_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window verdict the rules stream emitted, with its members and batch."""
    sink = run_rules(spark, record_stream(spark, data_dir), fresh_dir(spark, "rules-stream"), full_members=True)
    return sink.verdicts(spark)


def stream_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocklist entries the rules stream made, clocked by batch time."""
    sink = run_rules(spark, record_stream(spark, data_dir), fresh_dir(spark, "rules-stream"))
    return sink.blocklist(spark)
