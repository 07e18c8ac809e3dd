"""The command-line entry point lists the jobs and runs one."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from stockroom.__main__ import jobs


def test_every_job_is_listed():
    names = set(jobs())
    assert {"load_star", "top10_products", "csv_feed_ingest", "feed_stream_ingest"} <= names
    assert "output_root" not in names and len(names) >= 80


def test_runs_a_job_and_writes_its_result(small, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "top")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "stockroom", "top10_products", small, "--output", out],
                          cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
