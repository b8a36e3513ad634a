import base64

import pyarrow.parquet as pq
import pytest

from reelwright.jobs import stored_views
from reelwright.jobs.catch_up import catch_up_migration
from reelwright.plans import overlaps
from reelwright.schema import TABLES
from reelwright.sources.warehouse import Warehouse
from tests.support import (
    collect_rows,
    run_sql,
    stopped_before_commit,
)


def test_materialized_views_stay_stale_until_refresh_commits(spark, tables, target):
    db = tables(actor=[{}], film=[{"length": 59}], film_actor=[{}], film_category=[{}])
    stored_views.materialize_views(spark, db, target)
    with stopped_before_commit(lambda tables, progress: "film_list" in tables):
        stored_views.refresh_stale_views(spark, db, target)
    snapshot = Warehouse(spark, target).current
    assert (snapshot["film"].count(), snapshot["film_list"].count()) == (0, 1)

    drift = {
        name: tuple(counts)
        for name, *counts in collect_rows(
            stored_views.refresh_stale_views(spark, db, target)
        )
    }
    assert drift["film_list"] == (1, 0, 1, 0)
    assert drift["actor_info"] == (1, 1, 0, 1)
