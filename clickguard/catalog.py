"""Every query by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickguard.plans import archive, blocklist, clicks, comparison, jobs, quality, raw, reviews, scores, sketches, store, traffic
from clickguard.streaming import jobs as streams
from clickguard.streaming import guard, late

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (archive, blocklist, clicks, comparison, jobs, quality, raw, reviews, scores, sketches, store, traffic, streams, guard, late)


def queries() -> dict[str, Query]:
    """Public functions of the plan modules that take ``(spark, data_dir)``."""
    found: dict[str, Query] = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            returns = getattr(fn, "__annotations__", {}).get("return")
            if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and returns == "DataFrame":
                found[name] = fn
    return found
