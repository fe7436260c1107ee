"""Physical-plan properties: JVM-only hot paths, pruned scans, pre-aggregated shuffles."""

import re

from clickguard.config import DEFAULT
from clickguard.functions.events import WIRE_FIELDS
from clickguard.plans import archive, raw, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_window_metrics_is_jvm_only_and_prunes_the_scan(spark, small_dir):
    plan = _plan(archive.window_metrics(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    read = re.search(r"ReadSchema: struct<([^>]*)>", archive.window_metrics(spark, small_dir)._jdf.queryExecution().toString())
    assert read is not None
    assert set(re.findall(r"(\w+):", read.group(1))) == {"event_time", "category_id", "ip", "event_type"}
    assert "isnotnull(ip" in plan.lower() or "IsNotNull(ip)" in plan


def test_window_metrics_shuffles_only_partial_aggregates(spark, small_dir):
    plan = _plan(archive.window_metrics(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    # Each hash exchange sits directly above a partial aggregate.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            assert "HashAggregate" in lines[i + 1]


def test_parse_runs_in_the_jvm_once_per_record(spark, small_dir):
    plan = _plan(raw.parse_events(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("from_json(") == 1
    assert "Generate" in plan


def test_parse_looks_up_each_json_type_once(spark, small_dir):
    plan = _plan(raw.parse_events(spark, small_dir))
    assert plan.count("schemaOfVariant") == len(WIRE_FIELDS)


def test_labels_read_their_events_once(spark, small_dir):
    plan = _plan(archive.labelled_events(spark, small_dir))
    assert "collect_list" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_detector_labels_parse_each_record_once(spark, small_dir):
    events = raw.raw_events(spark, small_dir)
    for labels in (raw.rules_labels(events), raw.band_labels(events), raw.arrival_labels(events)):
        plan = _plan(labels)
        assert plan.count("from_json(") == 1
        assert plan.count("Exchange hashpartitioning") <= 3


def test_the_sweep_shuffles_no_event_once_for_each_window(spark, small_dir):
    plan = _plan(reviews.sweep(archive.archive_events(spark, small_dir), [DEFAULT]))
    assert plan.count("Exchange hashpartitioning") <= 3 and "SortMergeJoin" not in plan


def test_fitting_limits_judges_windows_where_their_ip_is(spark, small_dir):
    events = archive.archive_events(spark, small_dir)
    plan = _plan(reviews.swept_ips(events, [DEFAULT]).where("bot_windows > 0"))
    assert plan.count("Exchange hashpartitioning") == 2
