"""Tests for the failure and quarantine tables of the quality jobs. Invalid input is synthetic."""

from ridetide.quality import checks, cleaning
from ridetide.sources.archive import read_tables
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES
from tests.support import assert_same_rows, make_dataframe, values, wait

POLL_TIME = "2025-11-09 15:00"


def test_quality_tests_report_status_and_store_failing_rows(spark, warehouse):
    warehouse.store(
        PARKS, make_dataframe(spark, PARKS, [{"park_id": "p1", "park_name": "Park"}])
    )
    warehouse.store(
        RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, [wait(POLL_TIME, 20)])
    )
    assert checks.run_quality_tests(warehouse, warehouse).passed

    invalid_rows = [
        wait(POLL_TIME),
        wait(POLL_TIME),
        wait(POLL_TIME, -1, None),
        wait(POLL_TIME, 5, "r2", park_id="p9"),
    ]
    warehouse.store(RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, invalid_rows))
    assert not checks.run_quality_tests(warehouse, warehouse).passed
    failures = warehouse.read(checks.CHECKED_TABLES[0].failures)
    assert values(failures, "test_name", "standby_wait", "copies") == [
        ("negative_wait", -1, 1),
        ("null_ride_id", -1, 1),
        ("repeated_key", 10, 2),
        ("unlisted_park", 5, 1),
    ]


def test_cleaning_reconciles_row_counts_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    (waits,) = read_tables(spark, awkward_dir, RAW_WAIT_TIMES)
    clean_df = cleaning.write_clean_snapshots(warehouse, waits)
    quarantined_count = warehouse.read(cleaning.SNAPSHOTS_WITHOUT_RIDE).count()
    assert (
        quarantined_count
        and clean_df.groupBy().sum("copies").first()[0] + quarantined_count
        == waits.count()
    )
    assert_same_rows(
        cleaning.deduplicate_snapshots(clean_df).drop("copies"), clean_df.drop("copies")
    )
