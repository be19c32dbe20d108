from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from conftest import tables_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runs_a_job_from_the_command_line(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "snapshot")
    env = dict(os.environ, PYTHONPATH=REPO)
    result = subprocess.run(
        [sys.executable, "-m", "tickscope", "live_snapshot", tables_dir("sf0.001"), out, "--master", "local[2]"],
        cwd=REPO, env=env, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    written = spark.read.parquet(out)
    assert written.count() > 0 and "z_score" in written.columns
