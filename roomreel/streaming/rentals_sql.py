"""DuckDB reference queries used by the tests to verify the final results of the `rentals` streams."""

from roomreel.plans.rentals.building_blocks_sql import FILM_RENTALS

CUSTOMER_VISITS = """
WITH gaps AS (
    SELECT *, rental_date > lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date)
                            + INTERVAL 30 MINUTE AS after_pause
    FROM rental
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY rental_date) AS visit FROM gaps
)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end, count(*) AS rentals
FROM numbered GROUP BY customer_id, visit
"""

TRENDING_FILMS = f"""
WITH windowed AS (
    SELECT film_id, date_trunc('week', rental_date)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM {FILM_RENTALS}
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, film_id))::INT AS position,
       film_id, count(*) AS rentals
FROM windowed GROUP BY window_start, film_id
QUALIFY position <= 10
"""
