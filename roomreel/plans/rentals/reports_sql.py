"""DuckDB reference queries used by the tests to verify `reports`."""

from roomreel.plans.rentals.building_blocks_sql import (
    CATEGORY_LINKS,
    CUSTOMER_CITIES,
    FILM_RENTALS,
    RENTAL_DURATION_MICROS,
    UNIQUE_PAYMENTS,
)

FILMS_PER_CATEGORY = f"""
SELECT DISTINCT name, (SELECT count(*) FROM {CATEGORY_LINKS} WHERE category_name = c.name) AS film_count
FROM category c ORDER BY film_count DESC, name
"""

TOP_ACTORS_BY_RENTALS = f"""
WITH seen AS (SELECT actor_id FROM {FILM_RENTALS} JOIN film USING (film_id) JOIN film_actor USING (film_id))
SELECT * FROM (
    SELECT first_name, last_name, (SELECT count(*) FROM seen WHERE seen.actor_id = actor.actor_id) AS rentals_count
    FROM actor
)
QUALIFY dense_rank() OVER (ORDER BY rentals_count DESC) <= 10
"""

TOP_CATEGORY_BY_REVENUE = f"""
SELECT category_name AS name, sum(amount)::DECIMAL(28, 2) AS money_spent
FROM {UNIQUE_PAYMENTS} JOIN {FILM_RENTALS} USING (rental_id) JOIN {CATEGORY_LINKS} USING (film_id)
GROUP BY category_name
QUALIFY rank() OVER (ORDER BY money_spent DESC NULLS FIRST) = 1
"""

FILMS_NOT_IN_INVENTORY = "SELECT film_id, title FROM film ANTI JOIN inventory USING (film_id) ORDER BY film_id"

TOP_ACTORS_IN_CHILDREN_FILMS = f"""
SELECT *, dense_rank() OVER (ORDER BY appearance_number DESC) AS appearance_number_rank
FROM actor JOIN (
    SELECT actor_id, count(DISTINCT film_id) AS appearance_number
    FROM film_actor JOIN {CATEGORY_LINKS} USING (film_id) WHERE category_name = 'Children' GROUP BY actor_id
) USING (actor_id)
QUALIFY appearance_number_rank <= 3
ORDER BY appearance_number DESC, first_name, last_name, actor_id
"""

CUSTOMER_ACTIVITY_BY_CITY = """
SELECT c.city, count(*) FILTER (active = 1) AS active_customers, count(*) FILTER (active = 0) AS inactive_customers
FROM city c LEFT JOIN rental_customer USING (city_id)
GROUP BY c.city ORDER BY inactive_customers DESC, c.city
"""

TOP_CATEGORY_BY_HOURS_PER_CITY = f"""
SELECT city, category_name, sum({RENTAL_DURATION_MICROS}) / 3.6e9 AS category_rental_hours
FROM {FILM_RENTALS} JOIN {CUSTOMER_CITIES} USING (customer_id) JOIN {CATEGORY_LINKS} USING (film_id)
WHERE regexp_matches(city, '^A|-')
GROUP BY city, category_name
QUALIFY rank() OVER (PARTITION BY city ORDER BY sum({RENTAL_DURATION_MICROS}) DESC NULLS FIRST) = 1
ORDER BY city, category_name
"""
