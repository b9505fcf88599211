"""The command-line launcher finds every ready-made job."""

from shiftledger.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    jobs = available_jobs()
    for name in ("billable_hours_monthly", "check_foreign_keys", "stream_order_audit",
                 "load_validated_snapshot", "uninvoiced_billable_hours"):
        assert name in jobs
    assert main(["list"]) == 0
    assert "order_fill_rate" in capsys.readouterr().out.split()


def test_run_writes_a_result(small_dir, tmp_path):
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tmp_path / "fill"
    done = subprocess.run([sys.executable, "-m", "shiftledger", "run", "order_fill_rate", small_dir,
                           "--out", str(out), "--conf", "spark.master=local[2]"],
                          cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
