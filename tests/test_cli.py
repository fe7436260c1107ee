"""The command line lists and runs queries."""

import os
import tempfile

from clickguard.__main__ import main
from clickguard.catalog import queries


def test_catalog_holds_the_queries():
    names = queries()
    for name in ("window_metrics", "detect_by_rules", "blocklist_intervals", "detect_by_arrival_stream"):
        assert name in names
    assert "rule_set_rows" not in names


def test_run_writes_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    assert main(["rule_attribution", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
