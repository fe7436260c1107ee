"""Detector settings against analyst reviews: agreement, a sweep of the stored
rule sets, and limits fitted to the reviews.

An IP's review is its latest decisive one (``bot`` or ``human`` after trimming
and lower-casing); tied latest reviews that disagree leave the IP out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, Limits, RuleSet
from clickguard.operators.history import as_of
from clickguard.operators.metrics import classify, with_rate
from clickguard.operators.metrics import window_metrics as metrics_of
from clickguard.plans import archive
from clickguard.schema import EVENT_KEY
from clickguard.session import materialize, read_table


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """(ip, review): the latest decisive verdict per IP; ties that disagree are dropped."""
    clean = reviews.select(
        "ip", "reviewed_at", F.lower(F.trim(F.col("verdict"))).alias("review")
    ).where(F.col("review").isin("bot", "human"))
    latest = clean.groupBy("ip").agg(F.max("reviewed_at").alias("reviewed_at"))
    at_latest = clean.join(latest, ["ip", "reviewed_at"], "inner")
    agreed = at_latest.groupBy("ip").agg(F.min("review").alias("_lo"), F.max("review").alias("_hi"))
    return agreed.where(F.col("_lo") == F.col("_hi")).select("ip", F.col("_lo").alias("review"))


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of reviewed IPs by (analyst verdict, detector verdict)."""
    reviewed = latest_reviews(read_table(spark, data_dir, "ip_reviews"))
    summary = archive.flag_summary(archive.archive_events(spark, data_dir)).select("ip", "bot_windows")
    joined = reviewed.join(summary, "ip", "left")
    detector = F.when(F.coalesce(F.col("bot_windows"), F.lit(0)) > 0, F.lit("bot")).otherwise(F.lit("human"))
    return joined.groupBy("review", detector.alias("detector")).agg(F.count(F.lit(1)).alias("ips"))


# ---------------------------------------------------------------- rule-set sweep


VERDICTS = ("bot", "human", "unsure")


def review_history(reviews: DataFrame) -> DataFrame:
    """One verdict per IP and review time; reviews of the same time that differ are 'unsure'."""
    verdict = F.lower(F.trim("verdict"))
    known = reviews.where(F.col("ip").isNotNull() & F.col("reviewed_at").isNotNull() & verdict.isin(*VERDICTS))
    least, most = F.min(verdict), F.max(verdict)
    return known.groupBy("ip", "reviewed_at").agg(F.when(least == most, least).otherwise("unsure").alias("verdict"))


def reviewed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive event with the analyst verdict that was in force when it happened."""
    events = archive.archive_events(spark, data_dir).select(*EVENT_KEY)
    return as_of(events, review_history(read_table(spark, data_dir, "ip_reviews")), "reviewed_at")


REVIEWED_EVENTS_SQL = f"""
WITH h AS (SELECT ip, reviewed_at, lower(trim(verdict, ' ')) AS v FROM ip_reviews
           WHERE lower(trim(verdict, ' ')) IN ('bot', 'human', 'unsure')),
r AS (SELECT ip, reviewed_at, CASE WHEN min(v) = max(v) THEN min(v) ELSE 'unsure' END AS verdict FROM h GROUP BY ip, reviewed_at)
SELECT e.ip, e.category_id, e.event_time, e.event_type, r.verdict, r.reviewed_at
FROM ({archive.ARCHIVE_EVENTS_SQL}) e ASOF LEFT JOIN r ON e.ip = r.ip AND e.event_time >= r.reviewed_at
"""


#: Events for each partition of the sweep, so that the windows of one fit into memory.
PART_EVENTS = 250_000


def swept_ips(
    events: DataFrame, rule_sets: list[RuleSet], summary: Callable[[DataFrame], DataFrame] = lambda ips: ips
) -> DataFrame:
    """Per rule set and IP: its windows, how many are bots, and how many events lie in one of those.

    Events are counted once per IP, pane and category, in panes that fit the windows of all rule
    sets. These counts are dealt by IP. Each rule set then builds its windows from them where they
    are, so no copy of an event for each window is shuffled. ``summary`` is applied to each rule
    set's rows before they are put together, so that a task judges one rule set at a time.
    """
    pane = gcd(*[part for r in rule_sets for part in (r.windows.size_s, r.windows.slide_s)])
    t = F.unix_seconds("event_time")
    counts = events.groupBy("ip", (t - F.pmod(t, F.lit(pane))).alias("at"), "category_id").agg(
        F.count(F.lit(1)).alias("amount"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "view").alias("views"),
    )
    parts = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), events.count() // PART_EVENTS + 1)
    dealt = counts.repartition(parts, "ip")
    return reduce(DataFrame.unionByName, [summary(_swept_by(dealt, rules)) for rules in rule_sets])


def _swept_by(panes: DataFrame, rules: RuleSet) -> DataFrame:
    """``swept_ips`` for one rule set. All steps group by IP and more, so ``panes`` stay where they are."""
    slide, steps = rules.windows.slide_s, rules.windows.windows_per_event
    # Windows start with a slot of ``slide`` seconds; the earliest that holds part of a slot may end within it.
    reached = rules.windows.size_s - (steps - 1) * slide
    into = F.pmod("at", F.lit(slide))
    sums = [F.sum(name).alias(name) for name in ("amount", "clicks", "views")]
    slots = panes.groupBy("ip", (F.col("at") - into).alias("slot"), (into < reached).alias("early"), "category_id").agg(*sums)
    held = slots.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))).where(F.col("early") | (F.col("step") < steps - 1))
    own = [F.sum(F.when((F.col("step") == 0) & part, F.col("amount")).otherwise(0)).alias(name) for name, part in (("early", F.col("early")), ("late", ~F.col("early")))]
    by_category = held.groupBy("ip", (F.col("slot") - F.col("step") * slide).alias("start"), "category_id").agg(*sums, *own)
    windows = by_category.groupBy("ip", "start").agg(*sums, F.sum("early").alias("early"), F.sum("late").alias("late"), F.count(F.lit(1)).alias("categories"))
    judged = classify(with_rate(windows), rules.limits, with_flags=False)

    def in_bot(reach: int) -> Column:
        near = Window.partitionBy("ip").orderBy("start").rangeBetween(-reach * slide, 0)
        return F.max("is_bot").over(near)

    late = F.when(in_bot(max(steps - 2, 0)), F.col("late")).otherwise(0)
    hit = judged.select("ip", "is_bot", (F.when(in_bot(steps - 1), F.col("early")).otherwise(0) + late).alias("hit"))
    return hit.groupBy("ip").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if("is_bot").alias("bot_windows"), F.sum("hit").alias("bot_events")
    ).select(F.lit(rules.rule_set_id).cast("int").alias("rule_set_id"), "*")


def sweep(events: DataFrame, rule_sets: list[RuleSet]) -> DataFrame:
    """One row per rule set: windows, bot windows, flagged IPs and the share of events lying
    in at least one bot window (null without events)."""
    counts = swept_ips(events, rule_sets).groupBy("rule_set_id").agg(
        F.sum("windows").alias("windows"),
        F.sum("bot_windows").alias("bot_windows"),
        F.count_if(F.col("bot_windows") > 0).alias("flagged_ips"),
        F.sum("bot_events").alias("bot_events"),
    )
    names = F.array(*[F.struct(F.lit(r.rule_set_id).alias("rule_set_id"), F.lit(r.name).alias("name")) for r in rule_sets])
    sets = events.sparkSession.range(1).select(F.inline(names)).crossJoin(events.agg(F.count(F.lit(1)).alias("events")))
    count = {name: F.coalesce(F.col(name), F.lit(0)) for name in ("windows", "bot_windows", "flagged_ips", "bot_events")}
    share = F.try_divide(count.pop("bot_events"), F.col("events")).alias("bot_event_share")
    return sets.join(counts, "rule_set_id", "left").select("rule_set_id", "name", *[c.alias(n) for n, c in count.items()], share)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules detector once per stored rule set, with how much each flags."""
    return sweep(archive.archive_events(spark, data_dir), archive.rule_set_rows(spark, data_dir))


# ---------------------------------------------------------------- fitted limits

FEATURES = ("peak_events", "peak_rate", "peak_categories")
LIMIT_OF = {"peak_events": "max_events", "peak_rate": "max_rate", "peak_categories": "max_categories"}
TRAIN_SHARE = 0.8
#: Parts of about equal size that the values of a feature are cut into for a line search.
VALUE_RANGES = 256


def ip_features(events: DataFrame, rules: RuleSet = DEFAULT) -> DataFrame:
    """Per IP the peak of each metric over its windows. An IP has a bot window
    under limits (a, r, c) exactly when peak_events > a or peak_rate > r or
    peak_categories > c."""
    m = metrics_of(events, rules.windows)
    return m.groupBy("ip").agg(
        F.max("amount").cast("double").alias("peak_events"),
        F.max("rate").alias("peak_rate"),
        F.max("categories").cast("double").alias("peak_categories"),
    )


def _flag(limits: dict[str, float]):
    return (
        (F.col("peak_events") > F.lit(limits["peak_events"]))
        | F.coalesce(F.col("peak_rate") > F.lit(limits["peak_rate"]), F.lit(False))
        | (F.col("peak_categories") > F.lit(limits["peak_categories"]))
    )


def _best_cut(data: DataFrame, feature: str, limits: dict[str, float]) -> float:
    """Line search on one limit with the others fixed: the cut maximising F1.

    Rows flagged by the other two limits stay flagged; for the rest, flagging
    is ``feature > cut``. Per distinct feature value the bots and humans are
    counted, and suffix sums over those value rows give the counts flagged by
    every candidate cut at once. Sums run within ranges of values, so that no
    task sorts all of them; each range then adds the totals of those above it.
    """
    others = {k: v for k, v in limits.items() if k != feature}
    base = F.lit(False)
    for k, v in others.items():
        base = base | F.coalesce(F.col(k) > F.lit(v), F.lit(False))
    staged = data.withColumn("_base", base).withColumn("_bot", F.col("review") == "bot")
    fixed = staged.agg(
        F.count_if(F.col("_base") & F.col("_bot")).alias("tp0"),
        F.count_if(F.col("_base") & ~F.col("_bot")).alias("fp0"),
        F.count_if(F.col("_bot")).alias("bots"),
        F.percentile_approx(feature, [k / VALUE_RANGES for k in range(1, VALUE_RANGES)]).alias("borders"),
    ).first()
    borders = F.lit(sorted(set(fixed["borders"] or [0.0])))
    per_value = (
        staged.where(~F.col("_base") & F.col(feature).isNotNull())
        .groupBy(F.col(feature).alias("v"))
        .agg(F.count_if("_bot").alias("b"), F.count_if(~F.col("_bot")).alias("h"))
        .withColumn("part", F.size(F.filter(borders, lambda border: border < F.col("v"))))
    )

    def before(window, name: str) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    higher = Window.orderBy(F.col("part").desc())  # one row for each range
    totals = per_value.groupBy("part").agg(F.sum("b").alias("b"), F.sum("h").alias("h"))
    totals = totals.select("part", before(higher, "b").alias("_b"), before(higher, "h").alias("_h"))
    above = Window.partitionBy("part").orderBy(F.col("v").desc())
    within = per_value.select("part", "v", before(above, "b").alias("tp1"), before(above, "h").alias("fp1"))
    cuts = within.join(totals, "part").select("v", (F.col("tp1") + F.col("_b")).alias("tp1"), (F.col("fp1") + F.col("_h")).alias("fp1"))
    tp = F.lit(fixed["tp0"]) + F.col("tp1")
    fp = F.lit(fixed["fp0"]) + F.col("fp1")
    f1 = F.try_divide(2 * tp, F.lit(fixed["bots"]) + tp + fp)
    best = cuts.select("v", F.coalesce(f1, F.lit(0.0)).alias("f1")).orderBy(F.col("f1").desc(), F.col("v").desc()).first()
    return float(best["v"]) if best is not None else limits[feature]


def _metrics(data: DataFrame, limits: dict[str, float]) -> dict:
    flagged = _flag(limits)
    bot = F.col("review") == "bot"
    r = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flagged & bot).alias("tp"),
        F.count_if(flagged & ~bot).alias("fp"),
        F.count_if(~flagged & bot).alias("fn"),
        F.count_if(~flagged & ~bot).alias("tn"),
    ).first()
    return r.asDict()


def _f1(data: DataFrame, limits: dict[str, float]) -> float:
    m = _metrics(data, limits)
    return 2 * m["tp"] / max(1, 2 * m["tp"] + m["fp"] + m["fn"])


def _peaks(limits: Limits) -> dict[str, float]:
    """Limits by the peak they bound."""
    return {peak: float(getattr(limits, name)) for peak, name in LIMIT_OF.items()}


def fit_limits(data: DataFrame, start: Limits) -> dict[str, float]:
    """Coordinate ascent on F1 from ``start``, one limit at a time, until F1 no longer rises."""
    limits = _peaks(start)
    best = _f1(data, limits)
    while True:
        tried = dict(limits)
        for feature in FEATURES:
            tried[feature] = _best_cut(data, feature, tried)
        if (score := _f1(data, tried)) <= best:
            return limits
        limits, best = tried, score


def held_out(ip: Column) -> Column:
    """Whether an IP's reviews are kept from fitting: a fifth of all IPs, by a hash of the text."""
    return F.pmod(F.xxhash64(ip), F.lit(1000)) >= F.lit(int(TRAIN_SHARE * 1000))


def learn_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits fitted to analyst reviews, compared with the stored rule sets.

    Reviewed IPs are split by a hash of the IP into a training part (80%) and a held-out
    part. Limits for the default windows are fitted on the training part, starting from the
    stored limits that do best there. Every candidate is reported on both parts, a
    stored set by its verdicts on its own windows.
    """
    events = archive.archive_events(spark, data_dir)
    rule_sets = archive.rule_set_rows(spark, data_dir)
    split = F.when(held_out(F.col("ip")), "test").otherwise("train").alias("split")
    reviewed = materialize(latest_reviews(read_table(spark, data_dir, "ip_reviews")).select("ip", "review", split), "reviews")
    feats = ip_features(events).join(reviewed, "ip", "right").fillna({"peak_events": 0.0, "peak_categories": 0.0})
    data = materialize(feats, "review-features")

    def reviewed_bots(ips: DataFrame) -> DataFrame:
        return ips.where("bot_windows > 0").join(reviewed, "ip").groupBy("rule_set_id", "split", "review").count()

    hits = swept_ips(events, rule_sets, reviewed_bots).collect()
    hit = {(r["rule_set_id"], r["split"], r["review"]): r["count"] for r in hits}
    total = {(r["split"], r["review"]): r["count"] for r in reviewed.groupBy("split", "review").count().collect()}

    def stored(rules: RuleSet, part: str) -> dict:
        tp, fp = (hit.get((rules.rule_set_id, part, review), 0) for review in ("bot", "human"))
        bots, humans = (total.get((part, review), 0) for review in ("bot", "human"))
        return {"n": bots + humans, "tp": tp, "fp": fp, "fn": bots - tp, "tn": humans - fp}

    def f1_of(m: dict) -> float:
        return 2 * m["tp"] / max(1, 2 * m["tp"] + m["fp"] + m["fn"])

    train = data.where("split = 'train'")
    best = max(rule_sets, key=lambda rules: _f1(train, _peaks(rules.limits)), default=DEFAULT)
    fitted = fit_limits(train, best.limits)
    rows = []
    for part in ("train", "test"):
        found = [(r.name, (r.limits.max_events, r.limits.max_rate, r.limits.max_categories), stored(r, part)) for r in rule_sets]
        found.append(("learned", fitted.values(), _metrics(data.where(F.col("split") == part), fitted)))
        for name, limits, m in found:
            precision = m["tp"] / (m["tp"] + m["fp"]) if m["tp"] + m["fp"] else None
            recall = m["tp"] / (m["tp"] + m["fn"]) if m["tp"] + m["fn"] else None
            rows.append((name, part, *map(float, limits), m["n"], m["tp"], m["fp"], m["fn"], m["tn"], precision, recall, f1_of(m)))
    schema = (
        "candidate string, split string, max_events double, max_rate double, max_categories double, "
        "reviewed_ips long, true_pos long, false_pos long, false_neg long, true_neg long, "
        "precision double, recall double, f1 double"
    )
    return spark.createDataFrame(rows, schema)


REVIEW_AGREEMENT_SQL = f"""
WITH clean AS (
  SELECT ip, reviewed_at, lower(trim(verdict, ' ')) AS review FROM ip_reviews
  WHERE lower(trim(verdict, ' ')) IN ('bot', 'human')
),
latest AS (SELECT ip, max(reviewed_at) AS reviewed_at FROM clean GROUP BY ip),
decided AS (
  SELECT c.ip, min(c.review) AS review FROM clean c JOIN latest l USING (ip, reviewed_at)
  GROUP BY c.ip HAVING min(c.review) = max(c.review)
),
summary AS ({archive.IP_FLAG_SUMMARY_SQL})
SELECT d.review, CASE WHEN coalesce(s.bot_windows, 0) > 0 THEN 'bot' ELSE 'human' END AS detector,
       CAST(count(*) AS BIGINT) AS ips
FROM decided d LEFT JOIN summary s USING (ip)
GROUP BY 1, 2
"""

THRESHOLD_SWEEP_SQL = f"""
WITH ev AS (SELECT row_number() OVER () AS rid, * FROM ({archive.ARCHIVE_EVENTS_SQL})),
w AS (
  SELECT r.rule_set_id, r.name, r.window_s, r.max_events, r.max_rate, r.max_categories,
         ev.rid, ev.ip, ev.category_id, ev.event_type,
         (ev.t // r.slide_s) * r.slide_s - k.k * r.slide_s AS ws
  FROM ev CROSS JOIN rule_sets r
  CROSS JOIN LATERAL (SELECT unnest(range(0, (r.window_s + r.slide_s - 1) // r.slide_s)) AS k) k
  WHERE ev.t < (ev.t // r.slide_s) * r.slide_s - k.k * r.slide_s + r.window_s
),
g AS (
  SELECT rule_set_id, ip, ws, count(*) AS amount,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(DISTINCT category_id) AS categories,
         any_value(max_events) AS max_events, any_value(max_rate) AS max_rate, any_value(max_categories) AS max_categories
  FROM w GROUP BY rule_set_id, ip, ws
),
v AS (
  SELECT *, amount > max_events OR coalesce(CAST(clicks AS DOUBLE) / nullif(views, 0) > max_rate, false)
            OR categories > max_categories AS is_bot
  FROM g
),
hit AS (
  SELECT DISTINCT w.rule_set_id, w.rid FROM w JOIN v ON v.rule_set_id = w.rule_set_id AND v.ip = w.ip AND v.ws = w.ws
  WHERE v.is_bot
)
SELECT r.rule_set_id, r.name,
       (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.rule_set_id = r.rule_set_id) AS windows,
       (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.rule_set_id = r.rule_set_id AND v.is_bot) AS bot_windows,
       (SELECT CAST(count(DISTINCT ip) AS BIGINT) FROM v WHERE v.rule_set_id = r.rule_set_id AND v.is_bot) AS flagged_ips,
       (SELECT CAST(count(*) AS DOUBLE) FROM hit WHERE hit.rule_set_id = r.rule_set_id) / nullif((SELECT count(*) FROM ev), 0) AS bot_event_share
FROM rule_sets r
"""
