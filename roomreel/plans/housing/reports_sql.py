"""DuckDB reference queries used by the tests to verify `reports`."""

_AGE = "extract(year FROM age(TIMESTAMP '2026-01-01', s.birthday))"

ROOM_STUDENT_COUNTS = """
SELECT id, name, (SELECT count(*) FROM students s WHERE s.room = r.id) AS students_count FROM rooms r ORDER BY id
"""

ROOMS_LOWEST_AVERAGE_AGE = f"""
SELECT id, name, (SELECT avg({_AGE}) FROM students s WHERE s.room = r.id) AS average_age
FROM rooms r ORDER BY average_age NULLS LAST, id LIMIT 5
"""

ROOMS_LARGEST_AGE_DIFFERENCE = f"""
SELECT id, name, (SELECT max({_AGE}) - min({_AGE}) FROM students s WHERE s.room = r.id)::DOUBLE AS age_difference
FROM rooms r WHERE id IN (SELECT room FROM students) ORDER BY age_difference DESC NULLS FIRST, id LIMIT 5
"""

ROOMS_WITH_MIXED_SEXES = """
SELECT id, name FROM rooms r WHERE (SELECT count(DISTINCT sex) FROM students s WHERE s.room = r.id) > 1
"""

STUDENT_AGES = """
SELECT id, as_of, extract(year FROM age(as_of::TIMESTAMP, birthday))::INT AS age
FROM (SELECT *, unnest([DATE '2023-02-28', DATE '2026-01-01']) AS as_of FROM students)
"""

ROOM_PROFILE = f"""
SELECT r.id, r.name, count(s.id) AS students_count,
       count(*) FILTER (sex = 'M') AS male_count, count(*) FILTER (sex = 'F') AS female_count,
       min({_AGE})::INT AS min_age, max({_AGE})::INT AS max_age, avg({_AGE}) AS average_age,
       median({_AGE}) AS median_age, dense_rank() OVER (ORDER BY count(s.id) DESC) AS size_rank
FROM rooms r LEFT JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
"""
