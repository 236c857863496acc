"""DuckDB reference queries used to test the `customers` reports that can be expressed in SQL."""

from roomreel.plans.rentals.building_blocks_sql import (
    FILM_CATEGORIES,
    FILM_RENTALS,
    PAYMENTS_PER_RENTAL,
)

CUSTOMER_RENTAL_SUMMARY = f"""
WITH favourites AS (
    SELECT customer_id, category_name FROM {FILM_RENTALS} JOIN {FILM_CATEGORIES} USING (film_id)
    GROUP BY customer_id, category_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category_name) = 1
)
SELECT customer_id, count(rental_id) AS rentals, count(rental_id) - count(return_date) AS open_rentals,
       min(rental_date) AS first_rental, max(rental_date) AS last_rental,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid, category_name AS favourite_category
FROM rental_customer LEFT JOIN favourites USING (customer_id)
LEFT JOIN rental USING (customer_id) LEFT JOIN {PAYMENTS_PER_RENTAL} USING (rental_id)
GROUP BY customer_id, category_name
"""

CUSTOMER_COHORT_RETENTION = """
WITH firsts AS (
    SELECT customer_id, date_trunc('month', min(rental_date))::DATE AS cohort_month FROM rental GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS size FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, rental_date)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / max(size) AS retention
FROM rental JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY ALL
"""
