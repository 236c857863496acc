"""DuckDB reference queries used by the tests to verify `revenue`."""

from roomreel.plans.rentals.building_blocks_sql import (
    CUSTOMER_CITIES,
    FILM_CATEGORIES,
    FILM_RENTALS,
    RENTAL_DURATION_MICROS,
    PAYMENTS_PER_RENTAL,
    UNIQUE_PAYMENTS,
)

INCREMENTAL_CATEGORY_REVENUE = f"""
SELECT category_name, payment_date::DATE AS payment_day, count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS revenue
FROM {UNIQUE_PAYMENTS} JOIN {FILM_RENTALS} USING (rental_id) JOIN {FILM_CATEGORIES} USING (film_id)
WHERE amount IS NOT NULL
GROUP BY ALL
"""

MONTHLY_CATEGORY_REVENUE_TREND = f"""
WITH monthly AS (
    SELECT category_name, date_trunc('month', payment_day)::DATE AS month_start, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM ({INCREMENTAL_CATEGORY_REVENUE}) GROUP BY ALL
)
SELECT m.*, dense_rank() OVER (PARTITION BY m.month_start ORDER BY m.revenue DESC) AS revenue_rank,
       (m.revenue - p.revenue)::DECIMAL(28, 2) AS revenue_change,
       (sum(m.revenue) OVER (PARTITION BY m.category_name ORDER BY m.month_start))::DECIMAL(28, 2) AS running_revenue
FROM monthly m
LEFT JOIN monthly p ON p.category_name = m.category_name AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""

CITY_CATEGORY_TOTALS = f"""
WITH memberships AS (
    SELECT rental_id, city, category_name,
           ['city_category', 'city', 'category', 'all'][grouping(city, category_name) + 1] AS grain
    FROM {FILM_RENTALS} JOIN {CUSTOMER_CITIES} USING (customer_id) JOIN {FILM_CATEGORIES} USING (film_id)
    GROUP BY rental_id, CUBE (city, category_name)
)
SELECT grain, city, category_name, count(*) AS rentals, count(DISTINCT customer_id) AS renters,
       coalesce(sum({RENTAL_DURATION_MICROS}), 0) / 3.6e9 AS hours, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS revenue
FROM memberships JOIN rental USING (rental_id) LEFT JOIN {PAYMENTS_PER_RENTAL} USING (rental_id)
GROUP BY ALL
"""
