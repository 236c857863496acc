"""DuckDB reference query used to test `fact_table`."""

from roomreel.plans.rentals.building_blocks_sql import (
    CUSTOMER_CITIES,
    FILM_CATEGORIES,
    RENTAL_DURATION_MICROS,
    PAYMENTS_PER_RENTAL,
)

RENTAL_FACT_TABLE = f"""
WITH lists AS (SELECT film_id, list(category_name ORDER BY category_name) AS names FROM {FILM_CATEGORIES} GROUP BY 1)
SELECT rental_id, customer_id, rental_date, film_id, title, coalesce(names, []) AS categories, city,
       {RENTAL_DURATION_MICROS} / 3.6e9 AS hours, coalesce(payments, 0) AS payments,
       coalesce(paid, 0)::DECIMAL(28, 2) AS paid
FROM rental
LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id) LEFT JOIN lists USING (film_id)
LEFT JOIN {CUSTOMER_CITIES} USING (customer_id) LEFT JOIN {PAYMENTS_PER_RENTAL} USING (rental_id)
"""
