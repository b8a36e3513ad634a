"""Tests that batch commands work on a full run's output: modified documents with mixed schemas."""

import inspect

import pytest

from reelwright.cli import discover_commands
from reelwright.jobs.stages import run_all_stages
from reelwright.sources.tables import Source, open_tables

# This job requires the fully normalised database as input.
UNSUPPORTED_ON_COLLECTIONS = {"fold_lookup_tables"}


def requires_only_source(command) -> bool:
    _, source_param, *other_params = inspect.signature(command).parameters.values()
    return source_param.annotation == Source and all(
        p.default is not p.empty for p in other_params
    )


COMMANDS = {
    name: command
    for name, command in discover_commands().items()
    if requires_only_source(command) and name not in UNSUPPORTED_ON_COLLECTIONS
}


@pytest.fixture(scope="module")
def collections(spark, awkward_folder, tmp_path_factory):
    target = tmp_path_factory.mktemp("finished")
    run_all_stages(spark, awkward_folder, target)
    return {**open_tables(spark, awkward_folder), **open_tables(spark, target)}


@pytest.mark.parametrize("name", COMMANDS)
def test_command_returns_rows_on_modified_collections(spark, collections, name):
    # The run deleted all short films and moved all inventory to a store without an address row, so
    # these commands return no rows.
    expected_empty = {
        "orphans_after_purge",
        "restricted_film_delete",
        "sales_by_store",
        "short_film_dependents",
    }
    assert bool(COMMANDS[name](spark, collections).toArrow().num_rows) == (
        name not in expected_empty
    )
