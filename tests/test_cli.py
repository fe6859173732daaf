"""The command line runs the jobs with the same results as the library calls."""

from __future__ import annotations

import tempfile

from panelkit import cli
from tests.conftest import data_dir


def test_stream_command_runs_until_caught_up(spark):
    out = tempfile.mkdtemp(prefix="panelkit-cli-test-")
    report = cli.run(spark, ["stream", "annual", "--source", data_dir("sf0.001"), "--out", f"{out}/annual",
                             "--checkpoint", f"{out}/ckpt"])
    assert report["status"] == "caught up"
    from panelkit.streaming.pipelines import published_table

    assert published_table(spark, f"{out}/annual").count() > 0
