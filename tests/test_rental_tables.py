"""Tests for incrementally maintained rental tables, sampling and approximate aggregations."""

import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import desc

from roomreel.plans.rentals import estimates
from roomreel.plans.rentals.building_blocks_sql import (
    FILM_CATEGORIES,
    FILM_RENTALS,
    RENTAL_DURATION_MICROS,
)
from roomreel.plans.rentals.customers import sample_customer_histories
from roomreel.plans.rentals.fact_table import rental_fact_table
from roomreel.plans.rentals.revenue import DailyRevenue
from roomreel.plans.rentals.revenue_sql import INCREMENTAL_CATEGORY_REVENUE
from roomreel.sources.dataset import RENTAL_SCHEMAS, read_table
from tests.awkward_rows import TABLES, payment
from tests.support import assert_matches_sql, ordered, run_sql, tuples, write_tables

CATEGORY_RENTALS = f"{FILM_RENTALS} JOIN {FILM_CATEGORIES} USING (film_id)"


@pytest.fixture(params=["supplied", "awkward", "no_rows"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_rental_tables(spark, data_dir):
    return {name: read_table(spark, data_dir, name) for name in RENTAL_SCHEMAS}


def test_fact_table_rerun_overwrites_only_affected_month_partitions(
    spark, awkward, tmp_path
):
    rental_fact_table(spark, awkward, str(tmp_path))
    source = read_rental_tables(spark, awkward)
    fact_df = rental_fact_table(
        spark,
        source | {"rental": source["rental"].filter("rental_id = 3")},
        str(tmp_path),
    )
    assert ordered(fact_df.select("rental_id")) == [
        (id,) for id in range(1, 14) if id not in (2, 4)
    ]
    assert (tmp_path / "rental_month=2024-03-01").is_dir()


def test_daily_revenue_skips_duplicate_and_stale_runs(spark, awkward, tmp_path):
    for posted_before in (
        datetime(2025, 1, 1),
        datetime(2024, 6, 1),
        datetime(2025, 1, 1),
        None,
        None,
    ):
        revenue = DailyRevenue(spark, str(tmp_path))
        revenue.advance(awkward, posted_before)
    assert len(revenue.table.labels()) == 2
    assert_matches_sql(revenue.table.read(), INCREMENTAL_CATEGORY_REVENUE, awkward)


def test_daily_revenue_includes_payments_posted_at_min_and_max_timestamps(
    spark, tmp_path
):
    boundary_payments = [
        payment(-id, 1, "7", "2025-01-01", str(posted))
        for id, posted in enumerate([datetime.min, datetime.max], 1)
    ]
    source = write_tables(
        tmp_path / "source",
        **TABLES | {"payment": TABLES["payment"] + boundary_payments},
    )
    revenue = DailyRevenue(spark, str(tmp_path / "revenue"))
    for posted_before in (datetime.min, datetime(1, 1, 2), None, None):
        revenue.advance(source, posted_before)
    assert revenue.complete_through() == datetime.max
    assert_matches_sql(revenue.table.read(), INCREMENTAL_CATEGORY_REVENUE, source)


def test_sample_selects_ten_percent_per_city_with_full_histories(
    spark, folder, any_group_size
):
    population_sql = """
        SELECT customer_id, city_id, count(DISTINCT rental_id), count(DISTINCT payment_id)
        FROM rental_customer LEFT JOIN rental USING (customer_id) LEFT JOIN payment USING (rental_id) GROUP BY ALL
    """
    population = tuples(run_sql(population_sql, folder))
    sample = tuples(sample_customer_histories(spark, folder))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    city_sizes = Counter(row[1] for row in population)
    assert Counter(row[1] for row in sample) == {
        city: math.ceil(size / 10) for city, size in city_sizes.items()
    }


def test_sample_depends_on_seed_not_row_order(spark, supplied):
    source = read_rental_tables(spark, supplied)
    shuffled_source = source | {
        "rental_customer": source["rental_customer"]
        .repartition(5)
        .sortWithinPartitions(desc("customer_id"))
    }
    sample = ordered(sample_customer_histories(spark, source, seed=1))
    assert ordered(sample_customer_histories(spark, shuffled_source, seed=1)) == sample
    assert ordered(sample_customer_histories(spark, source, seed=2)) != sample


def test_approx_renter_counts_are_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT category_name, coalesce(month, 'all'), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(rental_date, '%Y-%m') AS month FROM {CATEGORY_RENTALS})
        GROUP BY category_name, ROLLUP (month)
    """
    for actual, expected in zip(
        ordered(estimates.approx_renters_per_category(spark, folder)),
        ordered(run_sql(exact_sql, folder)),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            3, 0.05 * expected[3]
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    sql = f"""
        SELECT category_name, list_sort(list({RENTAL_DURATION_MICROS} / 3.6e9))
        FROM {CATEGORY_RENTALS} WHERE return_date IS NOT NULL GROUP BY ALL
    """
    actual = ordered(estimates.approx_rental_hours_quantiles(spark, folder))
    for (name, count, *quantiles), (expected_name, hours) in zip(
        actual, ordered(run_sql(sql, folder)), strict=True
    ):
        assert (name, count) == (expected_name, len(hours)) and quantiles == sorted(
            quantiles
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count))
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def test_finds_all_heavy_hitter_customers_and_films(spark, folder):
    exact_sql = f"""
        SELECT kind, id, count(*) AS rentals, (SELECT count(*) FROM {FILM_RENTALS}) AS total
        FROM (SELECT unnest(['customer', 'film']) AS kind, unnest([customer_id, film_id]) AS id FROM {FILM_RENTALS})
        GROUP BY kind, id HAVING rentals >= 0.002 * (SELECT count(*) FROM {FILM_RENTALS})
    """
    assert_matches_sql(
        estimates.approx_heavy_renters_and_films(spark, folder), exact_sql, folder
    )
