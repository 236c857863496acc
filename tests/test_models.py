"""Evaluate the models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from roomreel.models.demand import forecast_category_demand
from roomreel.models.inactivity import predict_inactive_customers
from roomreel.models.loan_length import predict_rental_hours
from roomreel.models.recommendations import TopicModel, recommend_films
from roomreel.models.segments import segment_customers_by_taste
from roomreel.plans.rentals.building_blocks_sql import (
    FILM_CATEGORIES,
    FILM_RENTALS,
    RENTAL_DURATION_MICROS,
)
from roomreel.sources.dataset import RENTAL_SCHEMAS, read_table
from tests.support import (
    ts,
    ordered,
    run_sql,
    settings,
    read_stored_rows,
    tables,
    collect_task_metrics,
    tuples,
)


@pytest.fixture(params=["supplied", "awkward", "no_rows"])
def folder(request):
    return request.getfixturevalue(request.param)


def with_modified_table(spark, folder, table_name, transform):
    source = {name: read_table(spark, folder, name) for name in RENTAL_SCHEMAS}
    return source | {table_name: transform(source[table_name])}


def films_by_customer(folder, condition):
    sql = f"SELECT customer_id, list(film_id) FROM {FILM_RENTALS} WHERE {condition} GROUP BY ALL"
    return {customer: set(films) for customer, films in tuples(run_sql(sql, folder))}


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, folder, supplied, tmp_path
):
    history = films_by_customer(folder, "rental_date < '2025-10-01'")
    renter_counts = Counter(film for films in history.values() for film in films)
    recommendations = defaultdict(list)
    for customer, *recommendation in ordered(
        recommend_films(spark, folder, str(tmp_path))
    ):
        recommendations[customer].append(recommendation)

    assert recommendations.keys() <= history.keys()
    recommended_films = {}
    for customer, seen in history.items():
        positions, films, scores = (
            map(list, zip(*recommendations[customer]))
            if recommendations[customer]
            else ([], [], [])
        )
        recommended_films[customer] = set(films)
        assert positions == list(range(1, min(10, len(renter_counts) - len(seen)) + 1))
        assert len(recommended_films[customer] & renter_counts.keys() - seen) == len(
            films
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )

    if folder == supplied:
        holdout = {
            c: films
            for c, films in films_by_customer(
                folder, "rental_date >= '2025-10-01'"
            ).items()
            if c in history
        }
        films_by_popularity = sorted(
            renter_counts, key=lambda film: (-renter_counts[film], film)
        )
        hit_rate = np.mean(
            [bool(films & recommended_films[c]) for c, films in holdout.items()]
        )
        baseline_hit_rate = np.mean(
            [
                bool(
                    films
                    & set([f for f in films_by_popularity if f not in history[c]][:10])
                )
                for c, films in holdout.items()
            ]
        )
        assert hit_rate > 1.25 * baseline_hit_rate
        assert read_stored_rows(tmp_path / "quality") == [
            pytest.approx(
                {
                    "returning_customers": len(holdout),
                    "hit_share": hit_rate,
                    "popularity_hit_share": baseline_hit_rate,
                }
            )
        ]


def test_inactive_customers_score_higher_than_active_customers(
    spark, folder, supplied, tmp_path
):
    predictions = ordered(predict_inactive_customers(spark, folder, str(tmp_path)))
    labels_sql = "SELECT customer_id, CASE active WHEN 0 THEN true WHEN 1 THEN false END FROM rental_customer"
    assert [row[:2] for row in predictions] == ordered(run_sql(labels_sql, folder))
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if folder == supplied:
        inactive_scores, active_scores = (
            np.array([row[2] for row in predictions if row[1] is label])
            for label in (True, False)
        )
        auc = (np.sign(inactive_scores[:, None] - active_scores).mean() + 1) / 2
        assert auc > 0.8
        assert read_stored_rows(tmp_path / "quality")[0]["auc"] == pytest.approx(
            auc, abs=0.002
        )


def test_customer_label_does_not_leak_into_own_score(spark, supplied):
    predictions = ordered(predict_inactive_customers(spark, supplied))
    customer, _, probability = next(row for row in predictions if row[1])
    flipped_label = when(col("customer_id") == customer, 1).otherwise(col("active"))
    source = with_modified_table(
        spark,
        supplied,
        "rental_customer",
        lambda df: df.withColumn("active", flipped_label),
    )
    rescored_df = predict_inactive_customers(spark, source).filter(
        col("customer_id") == customer
    )
    assert tuples(rescored_df) == [
        (customer, False, pytest.approx(probability, abs=1e-9))
    ]


def test_rental_duration_predictions_beat_median_baseline(spark, folder, supplied):
    predictions = ordered(predict_rental_hours(spark, folder))
    sql = f"SELECT rental_id, {RENTAL_DURATION_MICROS} / 3.6e9 FROM rental WHERE rental_date >= '2025-07-01'"
    labels = ordered(run_sql(sql, folder))
    assert [row[:2] for row in predictions] == labels
    assert all(0 < hours < math.inf for *_, hours in predictions)
    if folder == supplied:
        training_clause = (
            "FROM rental WHERE return_date < '2025-07-01' AND return_date > rental_date"
        )
        ((median,),) = tuples(
            run_sql(
                f"SELECT median({RENTAL_DURATION_MICROS} / 3.6e9) {training_clause}",
                folder,
            )
        )
        y_true, y_pred = np.array(
            [row[1:] for row in predictions if (row[1] or 0) > 0]
        ).T
        assert np.abs(y_true - y_pred).mean() < 0.8 * np.abs(y_true - median).mean()


def test_segments_are_compact_and_centroid_distances_are_exact(
    spark, folder, supplied, tmp_path
):
    category_counts = defaultdict(dict)
    sql = f"""
        SELECT customer_id, category_code, count(*) FROM {FILM_RENTALS} JOIN film USING (film_id)
        JOIN category ON list_contains(category_codes, category_code) GROUP BY ALL
    """
    for customer, code, count in tuples(run_sql(sql, folder)):
        category_counts[customer][code] = count
    assignments = ordered(segment_customers_by_taste(spark, folder, str(tmp_path)))
    assert [row[:2] for row in assignments] == [
        (customer, sum(category_counts[customer].values()))
        for customer in sorted(category_counts)
    ]
    if not assignments:
        return

    codes = sorted({code for counts in category_counts.values() for code in counts})
    features = np.array(
        [
            [category_counts[customer].get(code, 0) / total for code in codes]
            for customer, total, *_ in assignments
        ]
    )
    segment_ids, segment_indices = np.unique(
        [row[2] for row in assignments], return_inverse=True
    )
    centroids = np.array(
        [
            features[segment_indices == index].mean(axis=0)
            for index in range(len(segment_ids))
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), segment_indices]
    assert set(segment_ids) <= set(range(8)) and [
        row[3] for row in assignments
    ] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert sum(row["customers"] for row in read_stored_rows(tmp_path)) == len(
        assignments
    )
    if folder == supplied:
        assert (assigned_distances**2).sum() <= 0.7 * (
            (features - features.mean(axis=0)) ** 2
        ).sum()


def test_segmentation_handles_high_cardinality_categories(spark):
    ids = range(1001)
    source = tables(
        spark,
        category=[(f"c{id}", "") for id in ids],
        film=[(id, "", [f"c{id}", f"c{id % 2}"]) for id in ids],
        inventory=[(id, id) for id in ids],
        rental=[(id, id, id, ts("2025-01-01"), None) for id in ids],
    )
    assignments = ordered(segment_customers_by_taste(spark, source))
    assert [row[:2] for row in assignments] == [(id, 1 + (id > 1)) for id in ids]
    assert not {row[2] for row in assignments[0::2]} & {
        row[2] for row in assignments[1::2]
    }


def test_demand_forecast_beats_seasonal_naive_baseline(spark, folder, supplied):
    sql = f"""
        SELECT category_name, rental_date::DATE, count(*)
        FROM {FILM_RENTALS} JOIN {FILM_CATEGORIES} USING (film_id) GROUP BY ALL
    """
    counts = Counter(
        {(name, day): count for name, day, count in tuples(run_sql(sql, folder))}
    )
    days = [date(2025, 12, day) for day in range(1, 29)]
    category_names = ordered(run_sql("SELECT DISTINCT name FROM category", folder))
    forecasts = ordered(forecast_category_demand(spark, folder))
    assert [row[:3] for row in forecasts] == [
        (name, day, counts[name, day]) for (name,) in category_names for day in days
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)
    if folder == supplied:
        baseline_error = sum(
            abs(actual - counts[name, date(2025, 11, 24) + timedelta(day.weekday())])
            for name, day, actual, _ in forecasts
        )
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
            < 0.85 * baseline_error
        )


@pytest.mark.parametrize(
    "model, hide_the_future, outcome",
    [
        (
            recommend_films,
            lambda rental_df: rental_df.filter("rental_date < '2025-10-01'"),
            "none",
        ),
        (
            forecast_category_demand,
            lambda rental_df: rental_df.filter("rental_date < '2025-12-01'"),
            "actual",
        ),
        (
            predict_rental_hours,
            lambda rental_df: rental_df.withColumn(
                "return_date", expr("if(return_date < '2025-07-01', return_date, NULL)")
            ),
            "actual_hours",
        ),
    ],
    ids=["recommendations", "demand", "loan length"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward, model, hide_the_future, outcome
):
    expected_df = model(
        spark, with_modified_table(spark, awkward, "rental", hide_the_future)
    ).drop(outcome)
    for actual, expected in zip(
        ordered(model(spark, awkward).drop(outcome)), ordered(expected_df), strict=True
    ):
        assert actual[:-1] == expected[:-1] and actual[-1] == pytest.approx(
            expected[-1]
        )


def test_recommendations_are_unchanged_with_smaller_top_k_cutoff(
    spark, awkward, monkeypatch
):
    expected = ordered(recommend_films(spark, awkward).drop("score"))
    monkeypatch.setattr("roomreel.models.recommendations._TOP_PLACES", 2)
    assert ordered(recommend_films(spark, awkward).drop("score")) == expected


def test_recommendations_are_unchanged_when_customer_history_spans_multiple_blocks(
    spark, awkward, monkeypatch
):
    expected = ordered(recommend_films(spark, awkward).drop("score"))
    monkeypatch.setattr("roomreel.models.recommendations._PART_RENTALS", 2)
    assert ordered(recommend_films(spark, awkward).drop("score")) == expected


def test_topic_model_avoids_per_iteration_history_shuffle_and_full_candidate_shuffle(
    spark, tmp_path
):
    history_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "id div 40 AS customer_id",
        "(id % 40 + id div 40) % 100 AS film_id",
        "1 AS rentals",
    )
    model = TopicModel(spark, str(tmp_path))

    def count_rows_shuffled(action):
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in collect_task_metrics(spark, action)
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        # The history is shuffled once each for weighting, block partitioning and the join with heavy renters' candidates.
        assert count_rows_shuffled(lambda: model.train(history_df, 100.0)) < 3 * 40_000
        assert (
            count_rows_shuffled(lambda: model.recommend(history_df, 10).toArrow())
            < 1.5 * 40_000
        )
