"""DuckDB reference queries used to test the `actors` reports that can be expressed in SQL."""

from roomreel.plans.rentals.building_blocks_sql import CUSTOMER_CITIES, FILM_RENTALS

TOP_ACTORS_PER_CITY = f"""
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY count(DISTINCT rental_id) DESC, actor_id))::INT AS position,
       actor_id, first_name, last_name, count(DISTINCT rental_id) AS rentals
FROM {FILM_RENTALS} JOIN {CUSTOMER_CITIES} USING (customer_id)
JOIN film USING (film_id) JOIN film_actor USING (film_id) JOIN actor USING (actor_id)
GROUP BY city, actor_id, first_name, last_name
QUALIFY position <= 3
"""

FREQUENT_COSTARS = f"""
WITH casts AS (SELECT DISTINCT * FROM film_actor),
demand AS (SELECT film_id, count(*) AS rentals FROM {FILM_RENTALS} GROUP BY film_id)
SELECT a.actor_id AS actor_id_a, b.actor_id AS actor_id_b, count(*) AS shared_films,
       coalesce(sum(rentals), 0)::BIGINT AS rentals
FROM casts a JOIN casts b USING (film_id) LEFT JOIN demand USING (film_id)
WHERE a.actor_id < b.actor_id
GROUP BY ALL HAVING count(*) >= 2
"""
