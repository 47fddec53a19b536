"""The command line finds jobs by name and writes their results."""

from __future__ import annotations

import os

import pytest

from storecast.__main__ import find_job
from storecast.plans import sales_reports


def test_find_job_resolves_report_names():
    assert find_job("customer_summary") is sales_reports.run_customer_summary
    with pytest.raises(SystemExit):
        find_job("no_such_report")


def test_main_writes_the_result(spark, sf001, scratch_dir):
    from storecast.__main__ import main
    out = os.path.join(scratch_dir, "top")
    main(["top_products", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 10
