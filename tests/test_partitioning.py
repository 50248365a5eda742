"""Results do not depend on how many shuffle partitions the session uses."""

import os

import pytest

from ledgerline.plans import ledger, risk, star
from tests.conftest import data_root

JOBS = [risk.customer_risk_profile, risk.customer_risk_ranking, ledger.running_balance, star.fact_transaction,
        risk.fact_loan_snapshot]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_with_any_partition_count(spark, job):
    root = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
