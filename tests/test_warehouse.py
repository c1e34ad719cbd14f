"""Tests for read isolation and data visibility during and after warehouse writes."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from threading import Barrier

import pytest

from ridetide.sources.archive import read_tables
from ridetide.sources.files import Folder
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES
from ridetide.sources.warehouse import Commit, ConcurrentWriteError
from tests.support import at, make_dataframe, values, wait

PARTITION_OVERWRITE_TABLE = replace(RAW_WAIT_TIMES, name="by_day", append_only=False)
FULL_OVERWRITE_TABLE = replace(PARTITION_OVERWRITE_TABLE, name="whole", dated_by=None)


def make_waits_for_days(spark, minutes, *days):
    return make_dataframe(
        spark,
        RAW_WAIT_TIMES,
        [wait(f"2025-11-{day:02} 23:59", minutes) for day in days],
    )


def collect_wait_minutes(df):
    return [minutes for (minutes,) in values(df, "standby_wait")]


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (RAW_WAIT_TIMES, [1, 1, 2]),
        (PARTITION_OVERWRITE_TABLE, [1, 2]),
        (FULL_OVERWRITE_TABLE, [2]),
    ],
)
def test_write_appends_or_overwrites_per_table_definition(
    spark, warehouse, table, expected
):
    initial_df = warehouse.store(table, make_waits_for_days(spark, 1, 1, 2))
    assert (
        collect_wait_minutes(warehouse.store(table, make_waits_for_days(spark, 2, 2)))
        == expected
    )
    assert collect_wait_minutes(initial_df) == [1, 1]


def test_failed_commit_writes_are_not_visible(spark, warehouse):
    warehouse.store(FULL_OVERWRITE_TABLE, make_waits_for_days(spark, 1, 1))
    with pytest.raises(InterruptedError), warehouse.commit("doomed") as commit:
        commit.write_all(
            dict.fromkeys(
                [RAW_WAIT_TIMES, FULL_OVERWRITE_TABLE], make_waits_for_days(spark, 2, 1)
            )
        )
        assert collect_wait_minutes(commit.read(FULL_OVERWRITE_TABLE)) == [2]
        raise InterruptedError
    warehouse.store(RAW_WAIT_TIMES, make_waits_for_days(spark, 3, 1))
    assert collect_wait_minutes(warehouse.read(FULL_OVERWRITE_TABLE)) == [1]
    assert collect_wait_minutes(warehouse.read(RAW_WAIT_TIMES)) == [3]
    assert collect_wait_minutes(
        spark.sql(f"SELECT * FROM {warehouse.relation_sql(RAW_WAIT_TIMES)}")
    ) == [3]


def test_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.commit("slow") as commit:
        commit.write(FULL_OVERWRITE_TABLE, make_waits_for_days(spark, 1, 1))
        warehouse.store(FULL_OVERWRITE_TABLE, make_waits_for_days(spark, 2, 1))
    assert collect_wait_minutes(warehouse.read(FULL_OVERWRITE_TABLE)) == [2]


@pytest.mark.parametrize(
    ("other_table", "winners"), [(RAW_WAIT_TIMES, 1), (FULL_OVERWRITE_TABLE, 2)]
)
def test_race_after_conflict_check_allows_one_commit_per_table(
    spark, warehouse, monkeypatch, other_table, winners
):
    def check_and_wait(commit, other_commits):
        original_check(commit, other_commits)
        if not other_commits:
            barrier.wait(timeout=60)

    original_check = Commit._check_against
    barrier = Barrier(2)
    commits = Commit(warehouse, "one"), Commit(warehouse, "other")
    for commit, table in zip(commits, (RAW_WAIT_TIMES, other_table)):
        commit.write(table, make_waits_for_days(spark, 1, 1))
    monkeypatch.setattr(Commit, "_check_against", check_and_wait)
    with ThreadPoolExecutor(2) as pool:
        futures = [pool.submit(commit.publish) for commit in commits]
    failures = [type(future.exception()) for future in futures if future.exception()]
    assert failures == [ConcurrentWriteError] * (2 - winners)
    assert len(warehouse.commit_ids()) == winners
    assert collect_wait_minutes(warehouse.read(RAW_WAIT_TIMES)) == [1]


def test_crash_after_commit_claim_does_not_block_other_writers(
    spark, warehouse, monkeypatch
):
    def claim_and_crash(folder, name, claimant):
        original_claim(folder, name, claimant)
        raise InterruptedError

    original_claim = Folder.claim
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "claim", claim_and_crash)
        warehouse.store(FULL_OVERWRITE_TABLE, make_waits_for_days(spark, 1, 1))
    assert collect_wait_minutes(
        warehouse.store(RAW_WAIT_TIMES, make_waits_for_days(spark, 2, 1))
    ) == [2]
    assert collect_wait_minutes(warehouse.read(FULL_OVERWRITE_TABLE)) == [1]


def test_write_preserves_temporary_files_of_other_jobs(spark, warehouse):
    temp_file = f"{RAW_WAIT_TIMES.name}/_temporary/0/_temporary/part-0"
    warehouse.folder.write_text(temp_file, "still being written")
    warehouse.store(RAW_WAIT_TIMES, make_waits_for_days(spark, 1, 1))
    assert warehouse.folder.exists(temp_file)


def test_date_partition_can_be_overwritten_with_no_rows(spark, warehouse):
    warehouse.store(PARTITION_OVERWRITE_TABLE, make_waits_for_days(spark, 1, 1, 2))
    with warehouse.commit("clear") as commit:
        commit.replace_days(PARTITION_OVERWRITE_TABLE, [date(2025, 11, 1)])
    assert values(warehouse.read(PARTITION_OVERWRITE_TABLE), "collected_at") == [
        (at("2025-11-02 23:59"),)
    ]


def test_only_overwritten_and_abandoned_folders_are_obsolete(spark, warehouse):
    Commit(warehouse, "abandoned").write(
        PARTITION_OVERWRITE_TABLE, make_waits_for_days(spark, 1, 3)
    )
    warehouse.store(
        PARTITION_OVERWRITE_TABLE,
        make_waits_for_days(spark, 2, 1).union(make_waits_for_days(spark, 3, 2)),
    )
    warehouse.store(PARTITION_OVERWRITE_TABLE, make_waits_for_days(spark, 4, 2))
    Commit(warehouse, "running").write(
        PARTITION_OVERWRITE_TABLE, make_waits_for_days(spark, 5, 1)
    )
    folders = warehouse.obsolete_folders(PARTITION_OVERWRITE_TABLE)
    assert collect_wait_minutes(spark.read.parquet(*folders)) == [1, 3]


def test_read_period_prunes_date_partitions(spark, warehouse):
    warehouse.store(RAW_WAIT_TIMES, make_waits_for_days(spark, 1, 1, 2, 3, 4))
    df = warehouse.read_period(
        RAW_WAIT_TIMES, at("2025-11-02 23:59"), at("2025-11-03 23:59")
    )
    assert values(df, "collected_at") == [(at("2025-11-02 23:59"),)]
    assert len(df.inputFiles()) == 2


def test_read_tables_raises_on_missing_warehouse_table(spark, warehouse):
    warehouse.store(RAW_WAIT_TIMES, make_waits_for_days(spark, 1, 1))
    assert collect_wait_minutes(
        *read_tables(spark, warehouse.folder.location, RAW_WAIT_TIMES)
    ) == [1]
    with pytest.raises(FileNotFoundError, match="parks"):
        read_tables(spark, warehouse.folder.location, RAW_WAIT_TIMES, PARKS)


def test_commit_rejects_path_traversal_in_label(warehouse):
    with pytest.raises(ValueError), warehouse.commit("../elsewhere"):
        pass
