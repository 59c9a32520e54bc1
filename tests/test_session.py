"""Jobs that write, in a new local session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from keyshift.jobs import layout
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", layout.write_clustered(spark, sys.argv[1]).count())
"""


def test_writing_job_needs_no_setting_in_local_mode(data_dir, tmp_path):
    env = {**os.environ, "PYTHONPATH": ROOT, "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, os.path.join(data_dir, "sf0.001")],
                          env=env, capture_output=True, text=True, timeout=300, check=False)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split("rows")[-1]) > 0
