"""Registry of the reports, builds and streaming jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from fractions import Fraction
from functools import partial

from roomreel.models import demand, inactivity, loan_length, recommendations, segments
from roomreel.plans import table_exports
from roomreel.plans.housing import audits as load_audits
from roomreel.plans.housing import intake, layout, loads, lookups, people, user_queries
from roomreel.plans.housing import reports as room_reports
from roomreel.plans.rentals import (
    actors,
    audits,
    customers,
    estimates,
    fact_table,
    films,
    reports,
    revenue,
    stock,
)
from roomreel.streaming.housing import IntakeQuality, RoomStatistics, StudentLoad
from roomreel.streaming.payments import (
    CityRevenueLeaders,
    HourlyTakings,
    RentalPaymentMatch,
)
from roomreel.streaming.rentals import CustomerVisits, TrendingFilms


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


# Read-only jobs that take (spark, source).
REPORTS = _index_by_name(
    room_reports.room_student_counts,
    room_reports.rooms_lowest_average_age,
    room_reports.rooms_largest_age_difference,
    room_reports.rooms_with_mixed_sexes,
    room_reports.room_profile,
    room_reports.student_ages,
    room_reports.preview_rooms,
    intake.coerce_intake_integers,
    intake.coerce_intake_birthdays,
    intake.validate_room_records,
    intake.validate_student_records,
    intake.intake_field_profile,
    load_audits.duplicate_record_audit,
    load_audits.load_counters,
    people.duplicate_enrolments,
    people.student_identity_clusters,
    reports.films_per_category,
    reports.top_actors_by_rentals,
    reports.top_category_by_revenue,
    reports.films_not_in_inventory,
    reports.top_actors_in_children_films,
    reports.customer_activity_by_city,
    reports.top_category_by_hours_per_city,
    revenue.monthly_category_revenue_trend,
    revenue.city_category_totals,
    films.top_films_per_category,
    films.film_performance,
    films.co_rented_films,
    films.similar_films_by_cast,
    actors.top_actors_per_city,
    actors.frequent_costars,
    actors.actor_collaboration_groups,
    actors.actor_degrees_of_separation,
    actors.actor_influence,
    customers.customer_rental_summary,
    customers.customer_cohort_retention,
    stock.idle_copies,
    stock.overlapping_rentals,
    stock.daily_open_rentals,
    stock.film_stock_utilisation,
    audits.rental_reference_audit,
    audits.payment_reconciliation,
    estimates.approx_rental_hours_quantiles,
    estimates.approx_heavy_renters_and_films,
)

# Jobs that take (spark, source, folder) and persist tables, exports or a model to that folder.
BUILDS = _index_by_name(
    loads.load_rooms,
    loads.load_students,
    loads.load_students_strict,
    loads.upsert_students_latest,
    loads.replay_orphan_students,
    intake.quarantine_rejected_records,
    load_audits.orphan_student_records,
    layout.students_layout_by_room,
    lookups.indexed_student_lookups,
    user_queries.query_loaded_tables,
    people.student_room_history,
    table_exports.export_students_json,
    table_exports.export_students_xml,
    table_exports.export_payments_by_format,
    table_exports.export_loan_durations,
    fact_table.rental_fact_table,
    revenue.incremental_category_revenue,
    customers.sample_customer_histories,
    estimates.approx_renters_per_category,
    recommendations.recommend_films,
    inactivity.predict_inactive_customers,
    loan_length.predict_rental_hours,
    segments.segment_customers_by_taste,
    demand.forecast_category_demand,
)

STREAMS = {
    "load_students": StudentLoad,
    "intake_quality": IntakeQuality,
    "room_statistics": RoomStatistics,
    "hourly_takings": HourlyTakings,
    "rental_payment_match": RentalPaymentMatch,
    "city_revenue_leaders": CityRevenueLeaders,
    "customer_visits": CustomerVisits,
    "trending_films": TrendingFilms,
}


def get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def get_job_settings(job: Callable) -> dict[str, object]:
    """Return the job parameters that can be parsed from strings, mapped to their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, date | int | float | Fraction | str)
    }


def bind_settings(job: Callable, overrides: Mapping[str, str]) -> Callable:
    """Bind `overrides` to `job`, parsing each value as the type of its default. Unknown settings are ignored."""
    parsers = {
        name: date.fromisoformat if isinstance(default, date) else type(default)
        for name, default in get_job_settings(job).items()
    }
    return partial(
        job,
        **{
            name: parsers[name](value)
            for name, value in overrides.items()
            if name in parsers
        },
    )
