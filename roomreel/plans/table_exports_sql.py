"""DuckDB reference queries used by the tests to verify `table_exports`."""

EXPORT_STUDENTS_JSON = """
SELECT id, name, replace(strftime(birthday, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS birthday, sex, room
FROM students
"""

EXPORT_STUDENTS_XML = r"""
SELECT id,
       nullif(regexp_replace(name, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', chr(65533), 'g'), '') AS name,
       replace(strftime(birthday, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS birthday,
       nullif(regexp_replace(sex, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', chr(65533), 'g'), '') AS sex,
       room
FROM students
"""

EXPORT_PAYMENTS_BY_FORMAT = """
SELECT format, payment_id, rental_id, amount::DOUBLE AS amount,
       strftime(payment_date, '%Y-%m-%d') || if(format = 'json', 'T', ' ')
           || replace(strftime(payment_date, '%H:%M:%S.%f'), '.000000', '') AS payment_date,
       strftime(payment_date, '%Y-%m-%d') AS payment_day
FROM (SELECT DISTINCT *, unnest(['json', 'xml']) AS format FROM payment)
"""

EXPORT_LOAN_DURATIONS = """
WITH loans AS (
    SELECT rental_id, epoch_us(return_date) - epoch_us(rental_date) AS micros,
           (micros % 86400000000 + 86400000000) % 86400000000 AS of_day, (micros - of_day) // 86400000000 AS days
    FROM rental
)
SELECT format, rental_id,
       CASE WHEN days = 0 THEN '' WHEN abs(days) = 1 THEN days || ' day, ' ELSE days || ' days, ' END
           || replace(strftime(make_timestamp(of_day), '%-H:%M:%S.%f'), '.000000', '') AS duration,
       (micros || 'e-3')::DOUBLE AS millis, if(format = 'xml', millis::VARCHAR, NULL) AS millis_text,
       if(format = 'xml', if(micros IS NULL, 'False', 'True'), (micros IS NOT NULL)::VARCHAR) AS returned
FROM (SELECT *, unnest(['json', 'xml']) AS format FROM loans)
"""
