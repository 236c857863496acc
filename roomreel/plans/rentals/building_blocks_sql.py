"""Subqueries and expressions shared by the DuckDB reference queries for the rental reports."""

CATEGORY_LINKS = """(
    SELECT film_id, name AS category_name
    FROM (SELECT film_id, unnest(category_codes) AS category_code FROM film) JOIN category USING (category_code)
)"""

FILM_CATEGORIES = f"(SELECT DISTINCT * FROM {CATEGORY_LINKS})"

UNIQUE_PAYMENTS = "(SELECT DISTINCT * FROM payment)"

PAYMENTS_PER_RENTAL = f"(SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM {UNIQUE_PAYMENTS} GROUP BY 1)"

CUSTOMER_CITIES = (
    "(SELECT customer_id, city.city FROM rental_customer JOIN city USING (city_id))"
)

FILM_RENTALS = "(SELECT * FROM rental JOIN inventory USING (inventory_id))"

RENTAL_DURATION_MICROS = "(epoch_us(return_date) - epoch_us(rental_date))"
