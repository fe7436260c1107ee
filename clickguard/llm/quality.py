"""Quality rules as a ledger of failure bits.

Every rule is evaluated once. The ledger keeps the measurements and one bit for each rule
that fails, so a policy, which is a set of rules, is applied later by a bit mask, and the
effect of each rule within a policy comes from counts by mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5

#: Rules by bit: a text fails if the condition holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > 4 * n_words",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
}
BASE = ("few_words", "repeated_words")
#: Versions of the policy. Keep old ones, so that earlier decisions can be repeated.
POLICIES = {"base": BASE, "v1": tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("t"), F.array_remove(F.split(text, f"{SPACE}+"), "").alias("w"))
    windows = F.transform(
        F.slice("w", F.lit(1), F.greatest(F.lit(0), F.size("w") - WINDOW + 1)),
        lambda first, i: F.xxhash64(first, *[F.get("w", i + k) for k in range(1, WINDOW)]),
    )
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        windows.alias("g"),
    )
    # Only texts in which some window comes twice need the places of the windows.
    repeats = F.size(F.array_distinct("g")) < F.size("g")
    pairs = F.when(repeats, F.sort_array(F.transform("g", lambda x, i: F.struct(x.alias("x"), i.alias("i")))))
    rows = rows.withColumn("pairs", pairs).drop("g")
    twice = F.filter("pairs", lambda p, i: (p["x"] == F.get("pairs", i - 1)["x"]) | (p["x"] == F.get("pairs", i + 1)["x"]))
    rows = rows.withColumn("at", F.sort_array(F.transform(twice, lambda p: p["i"]))).drop("pairs")
    step = F.transform("at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - p, F.lit(WINDOW))))
    covered = F.aggregate(step, F.lit(0).cast("long"), lambda total, x: total + x)
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the measurements and ``failures``, one bit for each rule that fails.

    Words end at white space. ``n_repeat_words`` counts the words in windows of five that
    come twice or more in the text, the first included; ``n_dup_lines`` the lines with a word
    that equal an earlier one. Null texts count as empty. Other columns are not read.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failures: Column = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return _measured(docs).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: rows that fail it, and rows that would be kept without it."""
    own = mask(POLICIES[policy])
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(own)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]))
    per_rule = counts.select("failed", "n", rules.alias("r")).select("failed", "n", "r.*").groupBy("rule")
    return per_rule.agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this"),
    )


def judged(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the policy's verdict."""
    return ledger(docs).withColumn("base_failed", ~passes("base")).withColumn("kept", passes("base") & passes(policy))
