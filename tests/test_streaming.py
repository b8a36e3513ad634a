"""Tests for file-source streaming jobs, including interruptions, restarts and batch replays."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from reelwright.operators.frames import create_summary_df
from reelwright.sources import ranges
from reelwright.sources.warehouse import Warehouse
from reelwright.statements import load_statement
from reelwright.streaming import live_tables, payments, rentals
from tests.builders import (
    append_feed_files,
    make_dump_file_rows,
    format_dump_line,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    list_scratch_folders,
    stopped_before_commit,
)

STREAMS = [
    payments.stream_migrate_payments,
    payments.stream_revenue_per_staff,
    payments.stream_daily_store_sales,
    payments.stream_monthly_rewards,
    rentals.stream_stock_status,
    rentals.stream_unpaid_rentals,
    rentals.stream_dump_upserts,
]


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_restart_before_or_after_batch_commit_is_idempotent(
    spark, awkward_folder, target, stream
):
    expected = run_sql(awkward_folder, load_statement(f"streaming/{stream.__name__}"))
    initial_scratch_folders = list_scratch_folders(spark)
    with stopped_before_commit(lambda tables, progress: 1 in progress.values()):
        stream(spark, awkward_folder, target)
    assert_same_rows(stream(spark, awkward_folder, target), expected)

    # Delete the last commit log entry so Spark replays a batch that was already published.
    snapshot = Warehouse(spark, target).current
    last_batch_id = max(snapshot.progress.values())
    assert last_batch_id >= 2
    [commits_dir] = Path(target).glob("_streams/*/commits")
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    assert_same_rows(stream(spark, awkward_folder, target), expected)
    assert (commits_dir / str(last_batch_id)).exists()
    assert Warehouse(spark, target).current.version == snapshot.version
    assert list_scratch_folders(spark) == initial_scratch_folders


def test_single_file_directory_is_processed_in_multiple_batches(spark, landing, target):
    migrated_df = payments.stream_migrate_payments(
        spark, append_feed_files(landing, payment=[{}] * 9), target
    )
    assert migrated_df.count() == 9
    assert Warehouse(spark, target).current.progress == {"payment": 2}


def test_late_arriving_file_with_old_mtime_is_processed(spark, landing, target):
    source = append_feed_files(landing, payment=[{}])
    payments.stream_migrate_payments(spark, source, target)
    existing_files = set(landing.glob("*/*"))
    append_feed_files(landing, payment=[{"payment_id": 2}])
    (late_file,) = set(landing.glob("*/*")) - existing_files
    os.utime(late_file, (0, datetime(2020, 1, 1).timestamp()))
    assert payments.stream_migrate_payments(spark, source, target).count() == 2


def test_compaction_merges_small_batch_folders_and_skips_large_ones(
    spark, landing, target, monkeypatch
):
    monkeypatch.setattr(payments, "FOLDERS_BEFORE_COMPACTING", 3)
    first_folders = set()
    for payment_rows in ([{}] * 300, [{"payment_id": 301}], [{"payment_id": 302}]):
        migrated_df = payments.stream_migrate_payments(
            spark, append_feed_files(landing, payment=payment_rows), target
        )
        first_folder, *other_folders = (
            Warehouse(spark, target).current.stored["payment"].folders
        )
        first_folders.add(first_folder)
        assert len(other_folders) <= 1
    assert len(first_folders) == 1
    assert sorted(collect_rows(migrated_df, "payment_id")) == [
        (payment_id,) for payment_id in range(1, 303)
    ]


def test_batch_with_outlier_id_reads_only_matching_range_partitions(
    spark, landing, target, monkeypatch
):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 10)
    rental_ids = [*range(99), 2**60]
    source = append_feed_files(
        landing,
        inventory=[{}],
        rental=[{"rental_id": rental_id} for rental_id in rental_ids],
        payment=[],
        dump_lines=[],
    )
    streams = (payments.stream_daily_store_sales, rentals.stream_dump_upserts)
    for stream in streams:
        stream(spark, source, target)

    # Corrupt the partitions between the lowest and highest key ranges so that reading them fails.
    middle_partition_backups = {
        file: file.read_bytes() for file in Path(target).rglob("key_range=[1-8]/part-*")
    }
    assert len(middle_partition_backups) == 16
    for file in middle_partition_backups:
        file.write_bytes(b"not parquet")
    updated_ids = [3, 2**60] * 3
    lines = [
        format_dump_line("rental", rental_id=rental_id, staff_id=7)
        for rental_id in updated_ids
    ]
    payment_rows = [{"rental_id": rental_id} for rental_id in updated_ids]
    append_feed_files(
        landing, payment=payment_rows, dump_lines=make_dump_file_rows("rental", lines)
    )
    daily_sales_df, _ = (stream(spark, source, target) for stream in streams)

    for file, content in middle_partition_backups.items():
        file.write_bytes(content)
    assert collect_rows(daily_sales_df, "payments") == [(6,)]
    rentals_df = rentals.LIVE_RENTAL.read(Warehouse(spark, target).current)
    assert sorted(collect_rows(rentals_df, "rental_id", "staff_id")) == [
        (rental_id, 7 if rental_id in updated_ids else 1) for rental_id in rental_ids
    ]


def test_lookup_includes_rentals_added_between_runs(spark, landing, target):
    source = append_feed_files(landing, inventory=[{}], rental=[{}], payment=[{}])
    payments.stream_daily_store_sales(spark, source, target)
    append_feed_files(landing, rental=[{"rental_id": 2}], payment=[{"rental_id": 2}])
    assert collect_rows(
        payments.stream_daily_store_sales(spark, source, target), "payments"
    ) == [(2,)]


def test_rewritten_single_file_source_raises(spark, landing, target):
    payments.stream_migrate_payments(spark, write_tables(landing, payment=[{}]), target)
    with pytest.raises(ValueError, match="was rewritten"):
        payments.stream_migrate_payments(
            spark, write_tables(landing, payment=[{}, {}]), target
        )


def test_payments_are_deduplicated_across_restarts(spark, landing, target):
    source = append_feed_files(landing, staff=[{}], payment=[{"payment_id": 1}])
    payments.stream_revenue_per_staff(spark, source, target)
    append_feed_files(
        landing, payment=[{"payment_id": 2}, {"payment_id": 3, "amount": "0.50"}]
    )
    totals_df = payments.stream_revenue_per_staff(spark, source, target)
    assert collect_rows(totals_df, "bookings", "total_revenue") == [
        (2, Decimal("2.50"))
    ]


def test_late_arriving_payment_updates_totals_for_its_event_date(
    spark, landing, target
):
    on_time_payments = [
        {"payment_date": "2023-01-01 23:59:59"},
        {"payment_date": "2024-12-31"},
    ]
    source = append_feed_files(
        landing, rental=[{}], inventory=[{}], payment=on_time_payments
    )
    payments.stream_daily_store_sales(spark, source, target)
    append_feed_files(
        landing, payment=[{"payment_id": 3, "payment_date": "2023-01-01"}]
    )
    daily_sales_df = payments.stream_daily_store_sales(spark, source, target)
    assert sorted(collect_rows(daily_sales_df)) == [
        (1, date(2023, 1, 1), 2, 4),
        (1, date(2024, 12, 31), 1, 2),
    ]


def test_refund_revokes_reward_and_later_payment_restores_it(spark, landing, target):
    source = append_feed_files(landing, renter=[{}])
    for amounts, expected_count in ((["3.00"] * 3, 1), (["-0.03"], 0), (["0.01"], 1)):
        append_feed_files(landing, payment=[{"amount": amount} for amount in amounts])
        assert (
            payments.stream_monthly_rewards(spark, source, target).count()
            == expected_count
        )


def test_seven_day_payment_window_is_exact_for_any_weekday_and_arrival_order(
    spark, landing, target
):
    microsecond = timedelta(microseconds=1)
    week = timedelta(days=7)
    start_times = [datetime(2024, 3, 4) + timedelta(hours=12 * n) for n in range(14)]
    delays = [-microsecond, timedelta(0), week / 2, week, week + microsecond]
    cases = dict(enumerate((start, delay) for start in start_times for delay in delays))
    rental_rows = [
        {"rental_id": n, "rental_date": start} for n, (start, _) in cases.items()
    ]
    payment_rows = [
        {"rental_id": n, "payment_date": start + delay}
        for n, (start, delay) in cases.items()
    ]

    source = append_feed_files(
        landing, rental=rental_rows[::2], payment=payment_rows[1::2]
    )
    assert rentals.stream_unpaid_rentals(spark, source, target).count() == len(
        rental_rows[::2]
    )
    append_feed_files(landing, rental=rental_rows[1::2], payment=payment_rows[::2])
    unpaid_df = rentals.stream_unpaid_rentals(spark, source, target)
    assert sorted(collect_rows(unpaid_df, "rental_id")) == [
        (n,)
        for n, (_, delay) in cases.items()
        if delay in (-microsecond, week + microsecond)
    ]

    overdue_df = rentals.stream_unpaid_rentals(
        spark, source, target, as_of=start_times[1] + week
    )
    assert set(collect_rows(overdue_df, "rental_date")) == {(start_times[0],)}


def test_upsert_ignores_late_arriving_older_version(spark, landing, target):
    # The malformed line is synthetic test data.
    newer_rows = make_dump_file_rows(
        "rental",
        [format_dump_line("rental", last_update="2025-01-20"), "damaged on purpose"],
        "a.dat",
    )
    older_rows = make_dump_file_rows(
        "rental", [format_dump_line("rental", last_update="2025-01-10")], "b.dat"
    )
    source = append_feed_files(landing, rental=[{}, {}], dump_lines=newer_rows)
    rentals.stream_dump_upserts(spark, source, target)
    append_feed_files(landing, dump_lines=older_rows + newer_rows[1:])
    assert collect_rows(
        rentals.stream_dump_upserts(spark, source, target), "file_name"
    ) == [("a.dat",)]

    snapshot = Warehouse(spark, target).current
    assert rentals.LIVE_RENTAL.read(snapshot).count() == 2
    assert collect_rows(rentals.LIVE_RENTAL_QUARANTINE.read(snapshot), "reason") == [
        ("field_count",)
    ]


def test_small_changes_are_compacted_without_rewriting_base_table(
    spark, target, monkeypatch
):
    monkeypatch.setattr(live_tables, "BATCHES_BETWEEN_FOLDS", 2)
    warehouse = Warehouse(spark, target)
    table = live_tables.LiveTable("sizes", ("id",))
    expected, base_folders = {}, set()
    for batch_id, rows in enumerate(
        [[(n, 1) for n in range(100)], [(0, 2)], [(1, 0)], [(2, 5)], [(1, 7)]]
    ):
        changes_df = create_summary_df(spark, rows, "id int, size int")
        table.upsert(warehouse, changes_df, batch_id, remove=col("size") == 0)
        expected.update(rows)
        assert sorted(collect_rows(table.read(warehouse.current))) == [
            row for row in expected.items() if row[1]
        ]
        assert len(warehouse.current.stored["sizes_changes"].folders) <= 1
        base_folders.update(warehouse.current.stored["sizes_base"].folders)
    assert len(base_folders) == 1
