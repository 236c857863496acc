"""DuckDB reference queries used by the tests to verify the final results of the `payments` streams."""

from roomreel.plans.rentals.building_blocks_sql import (
    CUSTOMER_CITIES,
    FILM_CATEGORIES,
    FILM_RENTALS,
    UNIQUE_PAYMENTS,
)

HOURLY_TAKINGS = f"""
SELECT date_trunc('hour', payment_date) AS hour_start, count(*) AS payments,
       sum(greatest(amount, 0))::DECIMAL(28, 2) AS takings, sum(least(amount, 0))::DECIMAL(28, 2) AS refunds
FROM {UNIQUE_PAYMENTS} GROUP BY hour_start
"""

CITY_REVENUE_LEADERS = f"""
SELECT city, category_name, sum(amount)::DECIMAL(28, 2) AS revenue
FROM {UNIQUE_PAYMENTS} JOIN {FILM_RENTALS} USING (rental_id)
JOIN {CUSTOMER_CITIES} USING (customer_id) JOIN {FILM_CATEGORIES} USING (film_id)
WHERE amount IS NOT NULL
GROUP BY city, category_name
QUALIFY revenue = max(revenue) OVER (PARTITION BY city)
"""

RENTAL_PAYMENT_MATCH = f"""
SELECT r.rental_id, payment_id, customer_id, amount
FROM rental r LEFT JOIN {UNIQUE_PAYMENTS} p
    ON p.rental_id = r.rental_id AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 24 HOUR
"""
