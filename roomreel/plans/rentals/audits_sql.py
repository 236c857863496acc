"""DuckDB reference queries used to test `audits`."""

from roomreel.plans.rentals.building_blocks_sql import UNIQUE_PAYMENTS

RENTAL_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{foreign_key}' AS reference, count(*) AS checked, count(*) - count(value) AS null_values,
           count(value) FILTER (NOT found) AS dangling, count(DISTINCT value) FILTER (NOT found) AS dangling_keys
    FROM (SELECT value, value IN (SELECT {parent_sql}) AS found FROM (SELECT {child_sql}) AS used(value))
    """
    for foreign_key, child_sql, parent_sql in (
        (
            "film.category_codes",
            "unnest(category_codes) FROM film",
            "category_code FROM category",
        ),
        ("film_actor.actor_id", "actor_id FROM film_actor", "actor_id FROM actor"),
        ("film_actor.film_id", "film_id FROM film_actor", "film_id FROM film"),
        ("inventory.film_id", "film_id FROM inventory", "film_id FROM film"),
        (
            "rental_customer.city_id",
            "city_id FROM rental_customer",
            "city_id FROM city",
        ),
        (
            "rental.customer_id",
            "customer_id FROM rental",
            "customer_id FROM rental_customer",
        ),
        (
            "rental.inventory_id",
            "inventory_id FROM rental",
            "inventory_id FROM inventory",
        ),
        ("payment.rental_id", "rental_id FROM payment", "rental_id FROM rental"),
    )
)

PAYMENT_RECONCILIATION = f"""
SELECT rental_id,
       CASE WHEN count(rental_date) = 0 THEN 'unknown_rental'
            WHEN count(payment_id) = 0 THEN 'unpaid'
            WHEN bool_or(amount IS NULL) THEN 'missing_amount'
            WHEN sum(amount) <= 0 THEN 'nothing_collected'
            WHEN bool_or(payment_date < rental_date) THEN 'paid_early' END AS issue,
       count(payment_id) AS payments, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
FROM rental FULL JOIN {UNIQUE_PAYMENTS} USING (rental_id)
WHERE rental_id IS NOT NULL
GROUP BY rental_id HAVING issue IS NOT NULL
"""
