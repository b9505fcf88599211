"""The Python-side folds run on workers that cannot import the package."""

import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_admission_runs_without_the_package_on_workers(small_dir):
    script = textwrap.dedent(f"""
        import sys, tempfile
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession, functions as F
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
        from shiftledger.operators.workflows import admit_assignments
        from shiftledger.sources.tables import load_tables
        t = load_tables(spark, {small_dir!r})
        a = t.staff_assignment
        out = admit_assignments(a.filter(F.col("assignment_status_id") == 1),
                                a.filter(F.col("assignment_status_id") == 2), t.job_order, t.employee)
        print("ROWS", out.count())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tempfile.gettempdir(), env=env,
                          capture_output=True, text=True, timeout=600)
    assert "ROWS " in done.stdout, done.stderr[-2000:]
