"""The command line runs a job and reports failed checks through its exit status."""

from __future__ import annotations

import os

from resalekit.__main__ import main


def test_build_marts_succeeds_and_failed_checks_exit_with_one(spark, sf001, scratch):
    wh = os.path.join(scratch, "wh")
    assert main(["build-marts", "--tables", sf001, "--warehouse", wh, "--as-of", "2026-12-15"]) == 0
    assert os.path.isdir(os.path.join(wh, "monthly_summary"))
    # The test tables are dirty on purpose, so some of the 24 checks fail.
    assert main(["quality-report", "--tables", sf001, "--warehouse", os.path.join(scratch, "wh2"), "--as-of", "2026-12-15"]) == 1
    assert os.path.isdir(os.path.join(scratch, "wh2", "quality_report"))
