"""The command line runs a report in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_report_command_prints_the_report(data_root):
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "staylens", "--master", "local[2]", "report", "lead_time_by_country", f"{data_root}/sf0.001"],
        capture_output=True,
        text=True,
        env=env,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    header = [line for line in done.stdout.splitlines() if "estimated_time_before" in line]
    assert header and "avg_estimated_time" in header[0]
    assert "United States" in done.stdout


def test_unknown_report_is_refused(data_root):
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "staylens", "--master", "local[1]", "report", "no_such_report", f"{data_root}/sf0.001"],
        capture_output=True,
        text=True,
        env=env,
        timeout=600,
    )
    assert done.returncode != 0 and "no report named" in done.stderr
