"""The recommended session: its settings apply and a report runs on it."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tests.conftest import data_dir

SCRIPT = r"""
import sys
from fleetlake.session import RECOMMENDED_CONF, build_session
from fleetlake.plans import batch

spark = build_session("session-check", master="local[2]",
                      conf={"spark.checkpoint.dir": sys.argv[2], "spark.sql.shuffle.partitions": "4"})
for key, value in RECOMMENDED_CONF.items():
    assert spark.conf.get(key) == value, (key, spark.conf.get(key))
assert spark.conf.get("spark.checkpoint.dir") == sys.argv[2]
print(batch.row_count(spark, sys.argv[1]).first()[0])
"""


def test_build_session_applies_its_settings():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    shared = tempfile.mkdtemp(prefix="run-")
    out = subprocess.run([sys.executable, "-c", SCRIPT, data_dir("sf0.001"), shared], cwd=root,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert int(out.stdout.strip().splitlines()[-1]) > 0
