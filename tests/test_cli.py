import pytest
from pyspark.errors import AnalysisException

from reelwright.cli import discover_commands, main
from reelwright.sources.tables import open_tables
from tests.builders import format_dump_line, write_tables
from tests.support import collect_rows


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_commands())


def test_passes_options_to_query_and_writes_output(spark, tmp_path):
    source = write_tables(tmp_path / "source", film=[{"length": 70}, {"length": 90}])
    output = str(tmp_path / "output")
    main(
        ["short_film_count", "--source", source, "--minutes", "80", "--output", output]
    )
    assert collect_rows(spark.read.parquet(output)) == [(1,)]


def test_job_reads_dump_files_and_later_sources_override_earlier_ones(
    spark, tmp_path, target, capsys
):
    source = write_tables(tmp_path / "source", film=[{}])
    (tmp_path / "new_film_1.dat").write_text(
        format_dump_line("new_film", title="Arrival") + "\n\\.\n"
    )
    job_args = [
        "append_films_with_defaults",
        "--dump-files",
        str(tmp_path),
        "--run-time",
        "2025-03-01",
    ]
    main([*job_args, "--source", source, "--target", target])
    assert "Arrival" in capsys.readouterr().out
    assert (
        open_tables(spark, target)["film"].filter("month(last_update) = 3").count() == 1
    )

    main(["total_films", "--source", source, "--source", target])
    assert "|2|0|" in capsys.readouterr().out.replace(" ", "")


def test_exports_tables_via_connector_and_fails_if_output_exists(spark, tmp_path):
    source = write_tables(tmp_path / "source", actor=[{}, {}], store=[{}])
    export_args = [
        "export_collections",
        "--source",
        source,
        "--connector",
        "orc",
        "--options",
    ]
    main([*export_args, f"path={tmp_path}/out/{{table}}"])
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "actor",
        "store",
    ]
    assert spark.read.orc(f"{tmp_path}/out/actor").count() == 2
    with pytest.raises(AnalysisException, match="already exists"):
        main([*export_args, f"path={tmp_path}/out/{{table}}"])
