"""Every exact dataset against its reference SQL, run by DuckDB on the same files."""

import pytest

from oracle import assert_same_rows
from webtrail.plans import (
    loads,
    sessions,
)


def test_daily_product_runs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(
        loads.ga3_products_daily_runs_job(spark, data_dir), loads.GA3_PRODUCTS_DAILY_RUNS_SQL, data_dir
    )
