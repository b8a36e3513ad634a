"""Model tests on held-out rentals: recompute metrics and check for leakage past the cutoff."""

from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from reelwright.defaults import FORECAST_START, MODEL_CUTOFF
from reelwright.functions.dates import timestamp_ntz_literal
from reelwright.models.demand import forecast_category_rentals
from reelwright.models.late_returns import predict_late_returns
from reelwright.models.recommendations import recommend_films
from reelwright.plans import trade
from reelwright.runtime import Scratch
from reelwright.sources.tables import open_tables
from reelwright.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def db(spark, sample_folder):
    return dict(open_tables(spark, sample_folder))


def split_rentals_at_cutoff(db) -> tuple[dict, dict]:
    """Return the films each customer rented before the cutoff, and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    rentals_df = db["rental"].join(trade.copies(db), "inventory_id")
    for customer, film, rental_date in collect_rows(
        rentals_df, "customer_id", "film_id", "rental_date"
    ):
        (before if rental_date < MODEL_CUTOFF else after)[customer].add(film)
    return before, after


def suggestions_by_customer(result_df) -> dict[int, list[tuple]]:
    by_customer = defaultdict(list)
    for customer, *recommendation in sorted(collect_rows(result_df)):
        by_customer[customer].append(tuple(recommendation))
    return by_customer


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_recommends_up_to_ten_unseen_films_per_customer(spark, request, dataset):
    db = open_tables(spark, request.getfixturevalue(f"{dataset}_folder"))
    seen, _ = split_rentals_at_cutoff(db)
    known_films = set().union(*seen.values())
    by_customer = suggestions_by_customer(recommend_films(spark, db))
    assert set(by_customer) == {
        customer for customer, films in seen.items() if films != known_films
    }
    for customer, recommendations in by_customer.items():
        positions, films, scores = zip(*recommendations, strict=True)
        unseen = known_films - seen[customer]
        assert positions == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(set(films) & unseen) == len(films)
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_match_brute_force_scoring(spark, db):
    train_df = db["rental"].where(
        col("rental_date") < timestamp_ntz_literal(MODEL_CUTOFF)
    )
    rentals_df = train_df.join(trade.copies(db), "inventory_id")
    interactions = set(collect_rows(rentals_df, "customer_id", "store_id", "film_id"))
    seen, _ = split_rentals_at_cutoff(db)
    popularity = Counter(film for films in seen.values() for film in films)
    stores_by_customer = defaultdict(Counter)
    films_by_store = defaultdict(Counter)
    for customer, store, film in sorted(interactions):
        stores_by_customer[customer][store] += 1
        films_by_store[store][film] += 1
    home_store_share = sum(
        max(stores.values()) for stores in stores_by_customer.values()
    ) / (len(interactions) + 1)

    for customer, recommendations in suggestions_by_customer(
        recommend_films(spark, db)
    ).items():
        store_popularity = films_by_store[
            stores_by_customer[customer].most_common(1)[0][0]
        ]
        store_weight, global_weight = home_store_share / store_popularity.total(), (
            1 - home_store_share
        ) / len(interactions)
        scores = [
            store_weight * store_popularity[film] + global_weight * popularity[film]
            for film in popularity.keys() - seen[customer]
        ]
        top_scores = sorted(scores, reverse=True)[:10]
        assert [score for _, _, score in recommendations] == pytest.approx(top_scores)


def test_recommendations_beat_popularity_baseline_without_leakage(spark, db, target):
    result_df = recommend_films(spark, db, target)
    by_customer, (seen, held_out) = suggestions_by_customer(
        result_df
    ), split_rentals_at_cutoff(db)
    popularity = Counter(film for films in seen.values() for film in films)
    popular_films = sorted(popularity, key=lambda film: (-popularity[film], film))

    def compute_hit_rate(recommend) -> float:
        returning_customers = seen.keys() & held_out.keys()
        return sum(
            not held_out[c].isdisjoint(recommend(c)) for c in returning_customers
        ) / len(returning_customers)

    model_hit_rate = compute_hit_rate(
        lambda customer: [film for _, film, _ in by_customer[customer]]
    )
    baseline_hit_rate = compute_hit_rate(
        lambda customer: [f for f in popular_films if f not in seen[customer]][:10]
    )
    assert model_hit_rate > 1.3 * baseline_hit_rate
    metrics_df = open_tables(spark, target)["recommendations_quality"]
    assert collect_rows(metrics_df, "hit_rate", "baseline_hit_rate") == [
        pytest.approx((model_hit_rate, baseline_hit_rate))
    ]

    train_df = db["rental"].where(
        col("rental_date") < timestamp_ntz_literal(MODEL_CUTOFF)
    )
    assert_same_rows(recommend_films(spark, {**db, "rental": train_df}), result_df)


def test_recommend_films_does_not_broadcast_even_small_tables(
    spark, tables, monkeypatch
):
    plans = []
    original_table = Scratch.table
    original_write = Warehouse.write

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        Scratch,
        "table",
        lambda self, df, *args: original_table(self, capture_plan(df), *args),
    )
    monkeypatch.setattr(
        Warehouse,
        "write",
        lambda self, name, df, *args: original_write(
            self, name, capture_plan(df), *args
        ),
    )
    db = tables(
        inventory=[{"film_id": 1}, {"film_id": 2}],
        rental=[
            {},
            {"customer_id": 2, "inventory_id": 2},
            {"rental_date": "2024-12-01"},
        ],
    )
    assert sorted(
        collect_rows(recommend_films(spark, db), "customer_id", "film_id")
    ) == [(1, 2), (2, 1)]
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line]
    # Broadcasts on `_slice` are allowed: ranking a hot store's films joins one total per
    # partition, regardless of data size.
    assert joins and not [
        join for join in joins if "Broadcast" in join and "_slice" not in join
    ]


def test_late_return_model_has_good_auc_and_calibration_without_leakage(
    spark, db, target
):
    result_df = predict_late_returns(spark, db, target)
    labeled_pdf = pd.DataFrame(
        collect_rows(result_df.dropna()), columns=result_df.columns
    )
    late_count = labeled_pdf.was_late.sum()
    on_time_count = (~labeled_pdf.was_late).sum()
    rank_sum = labeled_pdf.late_probability.rank()[labeled_pdf.was_late].sum()
    auc = (rank_sum - late_count * (late_count + 1) / 2) / (late_count * on_time_count)
    assert auc > 0.74
    assert labeled_pdf.late_probability.mean() == pytest.approx(
        labeled_pdf.was_late.mean(), abs=0.03
    )
    metrics = open_tables(spark, target)["late_returns_quality"].first()
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    censored_return_date = when(
        col("return_date") < timestamp_ntz_literal(MODEL_CUTOFF), col("return_date")
    )
    censored_db = {
        **db,
        "rental": db["rental"].withColumn("return_date", censored_return_date),
    }
    assert_same_rows(
        predict_late_returns(spark, censored_db).drop("was_late"),
        result_df.drop("was_late"),
    )


def test_late_return_model_handles_constant_rental_duration(spark, db, target):
    films_df = db["film"].withColumn("rental_duration", lit(4))
    predict_late_returns(spark, {**db, "film": films_df}, target)
    metrics = open_tables(spark, target)["late_returns_quality"].first()
    assert metrics["area_under_roc"] > 0.7
    assert metrics["mean_probability"] == pytest.approx(metrics["late_share"], abs=0.03)


@pytest.mark.parametrize("kept_days", [[], [1], [9], [1, 9]])
def test_late_return_model_gives_valid_probability_with_minimal_history(
    spark, tables, kept_days
):
    history = [{"return_date": f"2024-01-{1 + days:02}"} for days in kept_days]
    new_customer_rental = {"rental_date": MODEL_CUTOFF, "customer_id": 2}
    db = tables(film=[{}], inventory=[{}], rental=[*history, new_customer_rental])
    [(_, probability, was_late)] = collect_rows(predict_late_returns(spark, db))
    assert 0 <= probability <= 1 and was_late is None


def test_forecast_beats_mean_baseline_without_leakage(spark, db, target):
    inventory_df = trade.copies(db).join(db["film_category"], "film_id")
    rentals_df = db["rental"].join(inventory_df, "inventory_id")
    counts = Counter(
        (c, rental_date.date())
        for c, rental_date in collect_rows(
            rentals_df.select("category_id", "rental_date")
        )
    )
    categories = {category for category, day in counts if day < FORECAST_START}
    days = [FORECAST_START + timedelta(days=n) for n in range(-28, 28)]
    means = {
        category: sum(counts[category, day] for day in days[:28]) / 28
        for category in categories
    }

    result_df = forecast_category_rentals(spark, db, target)
    rows = collect_rows(result_df)
    assert sorted(
        (category, day, actual) for category, day, _, actual in rows
    ) == sorted(
        (category, day, counts[category, day])
        for category in categories
        for day in days[28:]
    )
    model_error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    baseline_error = sum(
        abs(means[category] - actual) for category, _, _, actual in rows
    )
    assert model_error < 0.9 * baseline_error
    metrics_df = open_tables(spark, target)["category_forecast_quality"]
    assert collect_rows(metrics_df, "error", "baseline_error") == [
        pytest.approx((model_error, baseline_error))
    ]

    train_df = db["rental"].where(
        col("rental_date") < timestamp_ntz_literal(FORECAST_START)
    )
    train_only_forecast_df = forecast_category_rentals(
        spark, {**db, "rental": train_df}
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_rentals"), result_df.drop("actual_rentals")
    )


def test_forecast_includes_categories_without_recent_rentals(
    spark, tables, empty_folder
):
    db = tables(
        inventory=[{}], film_category=[{}], rental=[{"rental_date": "2019-01-01"}]
    )
    assert (
        collect_rows(forecast_category_rentals(spark, db), "forecast_rentals")
        == [(0.0,)] * 28
    )
    assert forecast_category_rentals(spark, empty_folder).isEmpty()
