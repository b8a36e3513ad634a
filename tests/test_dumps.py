"""Tests for decoding, quarantining and loading dump files. All malformed lines are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from reelwright.functions.dump_fields import parse_field
from reelwright.jobs import merges, restore
from reelwright.operators.frames import create_summary_df
from reelwright.sources import dumps
from reelwright.sources.tables import open_tables
from reelwright.sources.warehouse import Warehouse
from reelwright.statements import load_statement
from tests.builders import make_dump_file_rows, format_dump_line
from tests.support import assert_same_rows, collect_rows, run_sql, stopped_before_commit

FIELD_CASES = {
    "string": {
        "": "",
        r"\N": None,
        r"\\N": r"\N",
        r" \N": r" \N",
        r"\\t\t0\\\t1": "\\t\t0\\\t1",
        r"\n\r\b\f\v": "\n\r\b\f\v",
        "\\q\\": "\\q\\",
    },
    "int": {"-007": -7, "2147483647": 2**31 - 1}
    | dict.fromkeys(["", "+1", " 1", "1\n", "1.0", "١", "2147483648"]),
    "decimal(4,2)": {"2.5": Decimal("2.50"), "-099.99": Decimal("-99.99")}
    | dict.fromkeys(["100", "1.", ".5", "1.234", "1e1"]),
    "boolean": {"t": True, "f": False} | dict.fromkeys(["T", "true", "1", ""]),
    "binary": {r"\\x": b"", r"\\x00fF": b"\x00\xff", r"\x41": b"A"}
    | dict.fromkeys(["", r"\\x0", r"\\xzz", "41"]),
    "timestamp_ntz": {
        "2024-03-10 02:30:00.12": datetime(2024, 3, 10, 2, 30, 0, 120_000)
    }
    | dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "0000-01-01 00:00:00",
            "2024-01-01",
            "2024-01-01 24:00:00",
        ]
    ),
    "array<string>": {
        "{}": (),
        '{a,"b, c",NULL,"NULL",""}': ("a", "b, c", None, "NULL", ""),
        r'{"\\"\\\\"}': ('"\\',),
        "{" + ",".join(['"' + r"\\\\" * 500 + '"'] * 500) + "}": ("\\" * 500,) * 500,
    }
    | dict.fromkeys(["", "{", "{,}", "{a,}", "{a b}", '{"a"b}', r'{"\\a"}', "{{a}}"]),
}

tricky_text = strategies.text(
    alphabet='\\\t\n\r"{}, tnNx01é😀', max_size=8
) | strategies.just("NULL")


@pytest.mark.parametrize("data_type", FIELD_CASES)
def test_parse_field_returns_null_unless_format_matches_exactly(spark, data_type):
    fields_df = create_summary_df(
        spark, [(text,) for text in FIELD_CASES[data_type]], "text string"
    )
    parsed_df = fields_df.select(
        "text", parse_field(col("text"), DataType.fromDDL(data_type))
    )
    assert dict(collect_rows(parsed_df)) == FIELD_CASES[data_type]


@hypothesis_settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    strategies.lists(
        strategies.tuples(
            tricky_text, strategies.lists(strategies.none() | tricky_text, max_size=4)
        ),
        min_size=30,
        max_size=60,
    )
)
def test_arbitrary_text_round_trips_through_dump_format(tables, films):
    lines = [
        format_dump_line("film", title=title, special_features=features)
        for title, features in films
    ]
    decoded_df = dumps.decode(
        tables(dump_lines=make_dump_file_rows("film", lines))["dump_lines"], "film"
    )
    loaded_rows = collect_rows(
        dumps.get_valid_rows(decoded_df, "film").orderBy("line_no"),
        "title",
        "special_features",
    )
    assert loaded_rows == [(title, tuple(features)) for title, features in films]


def test_quarantine_reports_leftmost_error_and_deduplicates_lines(spark, tables):
    lines = [
        format_dump_line("payment"),
        format_dump_line("payment") + "\t",
        format_dump_line("payment", {"staff_id": r"\N", "amount": "1000"}),
        format_dump_line("payment", {"amount": "1000", "payment_date": r"\N"}),
        "\\.",
        "",
    ]
    db = tables(
        dump_lines=make_dump_file_rows("payment", lines) * 2
        + make_dump_file_rows("Payment", lines[:1])
    )
    rejected_df = restore.quarantine_dump_lines(spark, db)
    assert sorted(collect_rows(rejected_df, "line_no", "reason", "column_name")) == [
        (1, "unknown_table", None),
        (2, "field_count", None),
        (3, "missing_value", "staff_id"),
        (4, "bad_value", "amount"),
    ]


def test_read_dump_files_numbers_lines_across_input_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "new_film_07.dat": [
            format_dump_line("new_film", title=f"Ночь {n}") for n in range(500)
        ]
        + [
            "\\.",
            "",
            "",
        ],
        "notes.txt": ["not a dump"],
        "staff.dat": [format_dump_line("staff"), "cut sh"],
    }
    (tmp_path / "new_film_07.dat").write_text(
        "\n".join(files["new_film_07.dat"]) + "\n", "utf-8"
    )
    (tmp_path / "staff.dat").write_bytes("\r\n".join(files["staff.dat"]).encode())
    (tmp_path / "notes.txt").write_text("not a dump")

    lines_df = dumps.read_dump_files(spark, tmp_path)
    assert sorted(collect_rows(lines_df, "file_name", "line_no", "raw_line")) == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert set(collect_rows(lines_df, "table_name")) == {
        ("new_film",),
        ("notes.txt",),
        ("staff",),
    }


def test_restore_from_text_files_matches_reference_sql(spark, sample_folder, tmp_path):
    lines_df = open_tables(spark, sample_folder)["dump_lines"]
    for name, _, line in sorted(
        set(collect_rows(lines_df, "file_name", "line_no", "raw_line"))
    ):
        with (tmp_path / name).open("ab") as file:
            file.write(f"{line}\n".encode())
    restored_df = restore.restore_dump(
        spark, {"dump_lines": dumps.read_dump_files(spark, tmp_path)}
    )
    assert_same_rows(
        restored_df, run_sql(sample_folder, load_statement("jobs/restore_dump"))
    )


def test_load_dump_accepts_custom_schema_for_unknown_table(spark, tables):
    db = tables(
        dump_lines=make_dump_file_rows("city", ["1\tLund", "\\N\tNowhere", "2\t\\N"])
    )
    loaded_df = restore.load_dump(
        spark, db, table="city", columns="id bigint NOT NULL, city string"
    )
    assert sorted(collect_rows(loaded_df, "id", "city")) == [(1, "Lund"), (2, None)]


def test_restore_refuses_to_overwrite_table_not_loaded_from_dumps(
    spark, tables, target
):
    db = tables(film=[{}])
    Warehouse(spark, target).publish({"film": db["film"]})
    with pytest.raises(ValueError, match="not loaded from dumps"):
        restore.restore_dump(spark, db, target)


def test_restore_is_idempotent(spark, awkward_folder, target):
    first_run_df = restore.restore_dump(spark, awkward_folder, target)
    assert_same_rows(restore.restore_dump(spark, awkward_folder, target), first_run_df)


def test_merge_is_atomic_and_idempotent(spark, tables, target):
    lines = [
        format_dump_line("rental", rental_id=1, staff_id=5),
        format_dump_line("rental", rental_id=2, staff_id=5, last_update="2023-01-01"),
        format_dump_line("rental", rental_id=3),
        "damaged",
    ]
    db = tables(
        rental=[{"return_date": "2024-01-02"}, {}],
        dump_lines=make_dump_file_rows("rental", lines),
    )
    with stopped_before_commit(lambda tables, progress: True):
        merges.merge_rental_dump(spark, db, target)
    assert "rental" not in Warehouse(spark, target).current

    merged_df = merges.merge_rental_dump(spark, db, target)
    assert sorted(
        collect_rows(merged_df, "rental_id", "staff_id", "return_date", "action")
    ) == [
        (1, 5, None, "updated"),
        (2, 1, None, "unchanged"),
        (3, 1, None, "inserted"),
    ]
    assert collect_rows(
        open_tables(spark, target)["rental_quarantine"], "raw_line"
    ) == [("damaged",)]

    rerun_df = merges.merge_rental_dump(
        spark, {**db, **open_tables(spark, target)}, target
    )
    assert_same_rows(rerun_df, merged_df.withColumn("action", lit("unchanged")))


def test_append_films_ingests_each_line_exactly_once(spark, tables, target):
    first_batch = make_dump_file_rows(
        "new_film", [format_dump_line("new_film")] * 2, "b.dat"
    )
    second_batch = make_dump_file_rows(
        "new_film", [format_dump_line("new_film")], "a.dat"
    )
    db = tables(film=[{"film_id": 40}], dump_lines=first_batch)
    for _ in range(2):
        assert merges.append_films_with_defaults(spark, db, target).count() == 3

    updated_db = {
        **tables(dump_lines=first_batch + second_batch),
        **open_tables(spark, target),
    }
    films_df = merges.append_films_with_defaults(spark, updated_db, target)
    assert sorted(collect_rows(films_df, "film_id", "rating", "is_new")) == [
        (40, None, False),
        (41, "G", False),
        (42, "G", False),
        (43, "G", True),
    ]
