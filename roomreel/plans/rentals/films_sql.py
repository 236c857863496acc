"""DuckDB reference queries used to test `films`."""

from roomreel.plans.rentals.building_blocks_sql import (
    FILM_CATEGORIES,
    FILM_RENTALS,
    RENTAL_DURATION_MICROS,
    PAYMENTS_PER_RENTAL,
)

TOP_FILMS_PER_CATEGORY = f"""
SELECT category_name, film_id, title, count(*) AS rentals,
       dense_rank() OVER (PARTITION BY category_name ORDER BY count(*) DESC) AS film_rank
FROM {FILM_RENTALS} JOIN film USING (film_id) JOIN {FILM_CATEGORIES} USING (film_id)
GROUP BY category_name, film_id, title
QUALIFY film_rank <= 3
"""

FILM_PERFORMANCE = f"""
SELECT film_id, title, count(DISTINCT inventory_id) AS copies, count(rental_id) AS rentals,
       count(DISTINCT customer_id) AS renters, avg({RENTAL_DURATION_MICROS}) / 3.6e9 AS average_hours,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS revenue, max(rental_date) AS last_rented
FROM film LEFT JOIN inventory USING (film_id) LEFT JOIN rental USING (inventory_id)
LEFT JOIN {PAYMENTS_PER_RENTAL} USING (rental_id)
GROUP BY film_id, title
"""

CO_RENTED_FILMS = f"""
WITH audiences AS (
    SELECT film_id, customer_id, count(*) OVER (PARTITION BY film_id) AS size
    FROM {FILM_RENTALS} GROUP BY film_id, customer_id
)
SELECT a.film_id AS film_id_a, b.film_id AS film_id_b, count(*) AS shared_customers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM audiences) / (a.size * b.size) AS lift
FROM audiences a JOIN audiences b ON a.customer_id = b.customer_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING count(*) >= 5
"""

SIMILAR_FILMS_BY_CAST = """
WITH casts AS (
    SELECT film_id, actor_id, count(*) OVER (PARTITION BY film_id) AS size FROM film_actor GROUP BY film_id, actor_id
)
SELECT a.film_id AS film_id_a, b.film_id AS film_id_b, count(*) AS shared_actors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a JOIN casts b ON a.actor_id = b.actor_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING shared_actors >= 3 AND similarity >= 0.5
"""
