"""Stored tables in a session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from kartotek.session import get_session
from kartotek.sources.snapshots import checkpointed, new_run_dir, write_snapshot
spark = get_session("local[1]")
path = write_snapshot(spark.range(3), new_run_dir(spark, "test"))
assert spark.read.parquet(path).count() == 3
assert checkpointed(spark.range(4)).count() == 4
"""


def test_local_session_without_checkpoint_setting():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
