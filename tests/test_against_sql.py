"""Compare every batch job that has a SQL equivalent with DuckDB on supplied, edge-case and empty tables."""

import pytest

from roomreel.plans import table_exports, table_exports_sql
from roomreel.plans.housing import (
    audits as housing_audits,
    audits_sql as housing_audits_sql,
    changes,
    changes_sql,
    intake,
    intake_sql,
    layout,
    layout_sql,
    loads,
    loads_sql,
    lookups,
    lookups_sql,
    people,
    people_sql,
    reports as housing_reports,
    reports_sql as housing_reports_sql,
    user_queries as housing_user_queries,
    user_queries_sql,
)
from roomreel.plans.rentals import (
    actors,
    actors_sql,
    audits as rental_audits,
    audits_sql as rental_audits_sql,
    customers,
    customers_sql,
    fact_table,
    fact_table_sql,
    films,
    films_sql,
    job,
    job_sql,
    reports as rental_reports,
    reports_sql as rental_reports_sql,
    revenue,
    revenue_sql,
    stock,
    stock_sql,
)
from tests.support import assert_matches_sql, run_on_folders, run_sql, tuples

REFERENCE_SQL = {
    loads.load_rooms: loads_sql.LOAD_ROOMS,
    loads.load_students: loads_sql.LOAD_STUDENTS,
    loads.load_students_strict: loads_sql.LOAD_STUDENTS_STRICT,
    loads.load_resume_after_stop: loads_sql.LOAD_RESUME_AFTER_STOP,
    job.rental_report_batch: job_sql.RENTAL_REPORT_BATCH,
    housing_reports.room_student_counts: housing_reports_sql.ROOM_STUDENT_COUNTS,
    housing_reports.rooms_lowest_average_age: housing_reports_sql.ROOMS_LOWEST_AVERAGE_AGE,
    housing_reports.rooms_largest_age_difference: housing_reports_sql.ROOMS_LARGEST_AGE_DIFFERENCE,
    housing_reports.rooms_with_mixed_sexes: housing_reports_sql.ROOMS_WITH_MIXED_SEXES,
    rental_reports.films_per_category: rental_reports_sql.FILMS_PER_CATEGORY,
    rental_reports.top_actors_by_rentals: rental_reports_sql.TOP_ACTORS_BY_RENTALS,
    rental_reports.top_category_by_revenue: rental_reports_sql.TOP_CATEGORY_BY_REVENUE,
    rental_reports.films_not_in_inventory: rental_reports_sql.FILMS_NOT_IN_INVENTORY,
    rental_reports.top_actors_in_children_films: rental_reports_sql.TOP_ACTORS_IN_CHILDREN_FILMS,
    rental_reports.customer_activity_by_city: rental_reports_sql.CUSTOMER_ACTIVITY_BY_CITY,
    rental_reports.top_category_by_hours_per_city: rental_reports_sql.TOP_CATEGORY_BY_HOURS_PER_CITY,
    intake.coerce_intake_integers: intake_sql.COERCE_INTAKE_INTEGERS,
    intake.coerce_intake_birthdays: intake_sql.COERCE_INTAKE_BIRTHDAYS,
    intake.validate_room_records: intake_sql.VALIDATE_ROOM_RECORDS,
    intake.validate_student_records: intake_sql.VALIDATE_STUDENT_RECORDS,
    intake.quarantine_rejected_records: intake_sql.QUARANTINE_REJECTED_RECORDS,
    housing_audits.duplicate_record_audit: housing_audits_sql.DUPLICATE_RECORD_AUDIT,
    housing_audits.orphan_student_records: housing_audits_sql.ORPHAN_STUDENT_RECORDS,
    housing_audits.load_counters: housing_audits_sql.LOAD_COUNTERS,
    intake.intake_field_profile: intake_sql.INTAKE_FIELD_PROFILE,
    table_exports.export_students_json: table_exports_sql.EXPORT_STUDENTS_JSON,
    table_exports.export_students_xml: table_exports_sql.EXPORT_STUDENTS_XML,
    table_exports.export_payments_by_format: table_exports_sql.EXPORT_PAYMENTS_BY_FORMAT,
    layout.students_layout_by_room: layout_sql.STUDENTS_LAYOUT_BY_ROOM,
    housing_user_queries.parameterised_student_search: user_queries_sql.PARAMETERISED_STUDENT_SEARCH,
    housing_reports.student_ages: housing_reports_sql.STUDENT_AGES,
    loads.upsert_students_latest: loads_sql.UPSERT_STUDENTS_LATEST,
    loads.replay_orphan_students: loads_sql.REPLAY_ORPHAN_STUDENTS,
    people.student_room_history: people_sql.STUDENT_ROOM_HISTORY,
    housing_reports.room_profile: housing_reports_sql.ROOM_PROFILE,
    people.duplicate_enrolments: people_sql.DUPLICATE_ENROLMENTS,
    fact_table.rental_fact_table: fact_table_sql.RENTAL_FACT_TABLE,
    revenue.incremental_category_revenue: revenue_sql.INCREMENTAL_CATEGORY_REVENUE,
    revenue.monthly_category_revenue_trend: revenue_sql.MONTHLY_CATEGORY_REVENUE_TREND,
    films.top_films_per_category: films_sql.TOP_FILMS_PER_CATEGORY,
    actors.top_actors_per_city: actors_sql.TOP_ACTORS_PER_CITY,
    revenue.city_category_totals: revenue_sql.CITY_CATEGORY_TOTALS,
    films.film_performance: films_sql.FILM_PERFORMANCE,
    customers.customer_rental_summary: customers_sql.CUSTOMER_RENTAL_SUMMARY,
    customers.customer_cohort_retention: customers_sql.CUSTOMER_COHORT_RETENTION,
    rental_audits.rental_reference_audit: rental_audits_sql.RENTAL_REFERENCE_AUDIT,
    rental_audits.payment_reconciliation: rental_audits_sql.PAYMENT_RECONCILIATION,
    stock.idle_copies: stock_sql.IDLE_COPIES,
    stock.overlapping_rentals: stock_sql.OVERLAPPING_RENTALS,
    stock.daily_open_rentals: stock_sql.DAILY_OPEN_RENTALS,
    stock.film_stock_utilisation: stock_sql.FILM_STOCK_UTILISATION,
    actors.frequent_costars: actors_sql.FREQUENT_COSTARS,
    films.co_rented_films: films_sql.CO_RENTED_FILMS,
    films.similar_films_by_cast: films_sql.SIMILAR_FILMS_BY_CAST,
    housing_user_queries.query_loaded_tables: user_queries_sql.QUERY_LOADED_TABLES,
    changes.update_and_delete_stored_rows: changes_sql.UPDATE_AND_DELETE_STORED_ROWS,
    table_exports.export_loan_durations: table_exports_sql.EXPORT_LOAN_DURATIONS,
    lookups.indexed_student_lookups: lookups_sql.INDEXED_STUDENT_LOOKUPS,
}

SORTED_REPORTS = {
    housing_reports.room_student_counts,
    housing_reports.rooms_lowest_average_age,
    housing_reports.rooms_largest_age_difference,
    rental_reports.films_per_category,
    rental_reports.films_not_in_inventory,
    rental_reports.top_actors_in_children_films,
    rental_reports.customer_activity_by_city,
    rental_reports.top_category_by_hours_per_city,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(spark, supplied, awkward, no_rows, job):
    for folder, result in run_on_folders(
        job, spark, [supplied, awkward, no_rows]
    ).items():
        assert_matches_sql(
            result, REFERENCE_SQL[job], folder, in_order=job in SORTED_REPORTS
        )


def test_preview_returns_up_to_five_distinct_rooms(spark, supplied, awkward, no_rows):
    for folder, preview in run_on_folders(
        housing_reports.preview_rooms, spark, [supplied, awkward, no_rows]
    ).items():
        rooms = set(tuples(run_sql("SELECT id, name FROM rooms", folder)))
        assert len(rooms & set(tuples(preview))) == len(preview) == min(5, len(rooms))
