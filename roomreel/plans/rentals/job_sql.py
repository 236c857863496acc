"""DuckDB reference query used to test the control totals from `job`."""

from roomreel.plans.rentals import reports_sql

RENTAL_REPORT_BATCH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({measure}), 0)::DOUBLE AS measure_total "
    f"FROM ({sql})"
    for name, measure, sql in (
        ("films_per_category", "film_count", reports_sql.FILMS_PER_CATEGORY),
        ("top_actors_by_rentals", "rentals_count", reports_sql.TOP_ACTORS_BY_RENTALS),
        ("top_category_by_revenue", "money_spent", reports_sql.TOP_CATEGORY_BY_REVENUE),
        ("films_not_in_inventory", "1", reports_sql.FILMS_NOT_IN_INVENTORY),
        (
            "top_actors_in_children_films",
            "appearance_number",
            reports_sql.TOP_ACTORS_IN_CHILDREN_FILMS,
        ),
        (
            "customer_activity_by_city",
            "inactive_customers",
            reports_sql.CUSTOMER_ACTIVITY_BY_CITY,
        ),
        (
            "top_category_by_hours_per_city",
            "category_rental_hours",
            reports_sql.TOP_CATEGORY_BY_HOURS_PER_CITY,
        ),
    )
)
