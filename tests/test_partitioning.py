"""Results do not depend on the number of shuffle partitions."""

import pytest

from shiftledger.plans import audit, billing, quality, reports, snapshots

from .oracle import rows_of_spark

JOBS = [reports.billable_hours_monthly, reports.client_monthly_workers, quality.check_foreign_keys,
        billing.uninvoiced_billable_hours, snapshots.assign_ids, audit.replay_order_history,
        quality.overlapping_assignments, quality.check_unique, audit.order_fill_lead_time]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_with_other_partition_counts(spark, odd_dir, job):
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(rows_of_spark(job(spark, odd_dir)), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert results[0] == results[1]
