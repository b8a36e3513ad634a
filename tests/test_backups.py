"""Tests for dumping a full database to text files and restoring it."""

import gzip

import pytest

from reelwright.jobs import backups, restore
from reelwright.jobs.reporting import get_report_warehouse
from reelwright.schema import TABLES
from reelwright.sources.dumps import read_dump_files
from reelwright.sources.load_scripts import CopyStatement, parse_load_script
from reelwright.sources.tables import open_tables
from reelwright.sources.warehouse import Warehouse
from tests.builders import format_dump_line
from tests.support import assert_same_rows, get_executed_plan, collect_rows

ACTOR_COPY_TARGET = "actor (actor_id, first_name, last_name, last_update)"
DUMP_TRAILER = "\\.\n\n\n"


def write_files(folder, copy_clauses, **contents):
    folder.mkdir()
    (folder / "load.sql").write_text(
        "".join(f"COPY {clause};\n" for clause in copy_clauses)
    )
    for name, text in contents.items():
        (folder / f"{name}.dat").write_text(text)
    return folder


def test_all_tables_round_trip_and_restore_is_idempotent(
    spark, awkward_folder, tmp_path, target
):
    source = open_tables(spark, awkward_folder)
    folder = tmp_path / "dump"
    reordered_tables = {
        name: source[name].select(TABLES[name].names[::-1]) for name in TABLES
    }
    backups.dump_database(
        spark, reordered_tables, folder, compressed=["film"], rows_per_file=150
    )
    assert len(list(folder.glob("*.dat"))) > len(TABLES)
    assert all(
        file.read_bytes().endswith(DUMP_TRAILER.encode())
        for file in folder.glob("*.dat")
    )
    assert gzip.decompress(next(folder.glob("*.dat.gz")).read_bytes()).endswith(
        DUMP_TRAILER.encode()
    )

    for _ in range(2):
        backups.restore_database_from_files(spark, folder, target)
    restored = open_tables(spark, target)
    for name in TABLES:
        assert_same_rows(restored[name], source[name])
    with pytest.raises(FileExistsError):
        backups.dump_database(spark, reordered_tables, folder)


@pytest.mark.parametrize(
    ("size", "tasks", "count"), [(0, 2, 1), (95, 3, 10), (25, 8, 3)]
)
def test_splits_table_into_complete_files_without_shuffle(
    spark, tmp_path, size, tasks, count
):
    df = spark.range(size, numPartitions=tasks)
    backups.dump_database(spark, {"things": df}, tmp_path, rows_per_file=10)
    texts = [file.read_text() for file in tmp_path.glob("*.dat")]
    assert len(texts) == count and all(text.endswith(DUMP_TRAILER) for text in texts)
    lines = [
        line for text in texts for line in text.removesuffix(DUMP_TRAILER).splitlines()
    ]
    assert sorted(map(int, lines)) == list(range(size))
    assert "Exchange" not in get_executed_plan(backups._assign_lines_to_files(df, 10))


def test_reports_malformed_lines_and_truncated_missing_or_unlisted_files(
    spark, tmp_path, target
):
    # The corrupt records are synthetic test data.
    folder = write_files(
        tmp_path / "dump",
        [
            *(f"{ACTOR_COPY_TARGET} FROM '{name}.dat'" for name in "abcd"),
            "city (id, name) FROM 'e f.dat'",
        ],
        a=f"1\tA\t\t2024-01-01 00:00:00\nx\tB\tC\t2024-01-01 00:00:00\n{DUMP_TRAILER}",
        b="2\tD\tE\t2024-01-01 00:00:00\n3\tF",
        c="",
        stray=f"9\n{DUMP_TRAILER}",
        **{"e f": f"7\tLund\n{DUMP_TRAILER}"},
    )
    backups.restore_database_from_files(
        spark, folder, target, schemas={"city": "id int"}
    )
    warehouse = Warehouse(spark, target)
    reports = get_report_warehouse(warehouse).current
    actors = collect_rows(warehouse.current["actor"], "actor_id", "last_name")
    assert sorted(actors) == [(1, ""), (2, "E")]
    assert collect_rows(warehouse.current["city"]) == [(7, "Lund")]
    assert sorted(
        collect_rows(reports["quarantine"], "file_name", "line_no", "reason")
    ) == [
        ("a.dat", 2, "bad_value"),
        ("b.dat", 2, "field_count"),
    ]
    assert dict(collect_rows(reports["dump_files"], "file_name", "state")) == {
        "a.dat": "whole",
        "b.dat": "broken off",
        "c.dat": "broken off",
        "d.dat": "missing",
        "e f.dat": "whole",
        "stray.dat": "unlisted",
    }


def test_duplicate_key_aborts_restore_without_publishing(spark, tmp_path, target):
    line = "1\tA\tB\t2024-01-01 00:00:00\n"
    folder = write_files(
        tmp_path / "dump",
        [f"{ACTOR_COPY_TARGET} FROM 'a.dat'"],
        a=line * 2 + DUMP_TRAILER,
    )
    with pytest.raises(backups.DuplicateKeyError):
        backups.restore_database_from_files(spark, folder, target)
    assert not Warehouse(spark, target).current


def test_load_script_parses_qualified_names_and_skips_other_statements():
    script = """
        CREATE TABLE shop.city (id int);
        COPY shop.city (id, "name") FROM stdin;
        copy shop."city" (id, "name") from '/backups/12.dat';
    """
    assert parse_load_script(script) == [
        CopyStatement("city", ("id", "name"), "12.dat")
    ]


def test_restore_without_load_script_loads_or_reports_every_file(
    spark, tmp_path, caplog
):
    (tmp_path / "later").mkdir()
    (tmp_path / "later/payment_1.dat.gz").write_bytes(
        gzip.compress(format_dump_line("payment").encode())
    )
    (tmp_path / "notes.txt").write_text("not a dump")
    (tmp_path / "_payment_2.dat").write_text(format_dump_line("payment"))
    report = restore.restore_dump(
        spark, {"dump_lines": read_dump_files(spark, tmp_path)}
    )
    assert sorted(collect_rows(report)) == [
        ("notes.txt", 1, 1, 0, 1),
        ("payment", 1, 1, 1, 0),
    ]
    assert "_payment_2.dat" in caplog.text
