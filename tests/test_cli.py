"""The command-line runner and its job registry."""

import os
import tempfile

from legiscope.__main__ import main


def test_runner_writes_a_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["top_transitions", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 5
