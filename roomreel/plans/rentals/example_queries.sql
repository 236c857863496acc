A query file to copy and adapt. The queries are plain PostgreSQL over the shop's normalised schema:
film, category, film_category, actor, film_actor, inventory, rental, payment, customer, address and city.

-- @mean_loan_days_by_category
WITH loans AS (
    SELECT category_id, SUM(EXTRACT(EPOCH FROM return_date - rental_date)) AS seconds, COUNT(return_date) AS returned
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film_category USING (film_id)
    GROUP BY category_id
)
SELECT category.name, SUM(seconds)::float8 / NULLIF(SUM(returned), 0) / 86400 AS mean_days
FROM category
LEFT JOIN loans USING (category_id)
GROUP BY category.name
ORDER BY mean_days DESC, category.name;

-- @households_by_city
SELECT city.city_id, city.city, COUNT(DISTINCT address.address_id) AS households, COUNT(*) AS customers
FROM customer
JOIN address ON address.address_id = customer.address_id
JOIN city ON city.city_id = address.city_id
GROUP BY city.city_id, city.city
ORDER BY households DESC, city_id;

-- @refunds_by_year
SELECT EXTRACT(YEAR FROM payment_date) AS "year", COUNT(*) AS refunds, SUM(-amount) AS refunded
FROM payment
WHERE amount < 0
GROUP BY 1
ORDER BY 1;
