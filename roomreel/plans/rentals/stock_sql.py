"""DuckDB reference queries used by the tests to verify `stock`."""

from roomreel.plans.rentals.building_blocks_sql import FILM_CATEGORIES, FILM_RENTALS

IDLE_COPIES = """
SELECT inventory_id, film_id, title, count(rental_id) AS rentals, max(rental_date) AS last_rented
FROM inventory LEFT JOIN film USING (film_id) LEFT JOIN rental USING (inventory_id)
WHERE inventory_id NOT IN (SELECT inventory_id FROM rental WHERE rental_date >= '2025-07-01' OR return_date IS NULL)
GROUP BY ALL
"""

OVERLAPPING_RENTALS = """
WITH loans AS (
    SELECT rental_id, inventory_id, epoch_us(rental_date) AS out,
           epoch_us(coalesce(return_date, TIMESTAMP '2026-01-01')) AS back
    FROM rental
)
SELECT a.rental_id AS rental_id_a, b.rental_id AS rental_id_b, inventory_id,
       (least(a.back, b.back) - greatest(a.out, b.out)) / 3.6e9 AS overlap_hours
FROM loans a JOIN loans b USING (inventory_id)
WHERE a.rental_id < b.rental_id AND overlap_hours > 0
"""

DAILY_OPEN_RENTALS = f"""
WITH calendar AS (
    SELECT name, unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT name FROM category)
)
SELECT name AS category_name, midnight::DATE AS calendar_day, count(rental_id) AS open_rentals
FROM calendar LEFT JOIN ({FILM_RENTALS} JOIN {FILM_CATEGORIES} USING (film_id))
    ON category_name = name AND rental_date <= midnight AND coalesce(return_date, 'infinity') > midnight
GROUP BY name, midnight
"""

FILM_STOCK_UTILISATION = """
WITH loans AS (
    SELECT inventory_id, epoch_us(greatest(rental_date, TIMESTAMP '2025-01-01')) AS out,
           epoch_us(least(return_date, TIMESTAMP '2026-01-01')) AS back
    FROM rental
), steps AS (
    SELECT inventory_id, unnest([out, back]) AS instant, unnest([1, -1]) AS step FROM loans WHERE back > out
), spans AS (
    SELECT inventory_id, sum(step) OVER by_time AS open_loans, lead(instant) OVER by_time - instant AS length
    FROM steps WINDOW by_time AS (PARTITION BY inventory_id ORDER BY instant)
)
SELECT film_id, count(DISTINCT inventory_id) AS copies,
       coalesce(sum(length) FILTER (open_loans > 0), 0) / 3.6e9 AS busy_hours,
       busy_hours / (copies * 8760) AS utilisation
FROM inventory LEFT JOIN spans USING (inventory_id)
GROUP BY film_id
"""
