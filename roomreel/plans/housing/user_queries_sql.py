"""DuckDB reference queries used to test `user_queries`."""

from roomreel.plans.housing.loads_sql import STORED_TABLES, TABLES_AFTER_LOAD

PARAMETERISED_STUDENT_SEARCH = """
SELECT run_no, s.id, s.name, s.birthday, r.name AS room_name
FROM (VALUES (1, 'F', 2000, 2004), (2, 'M', 1900, 1999), (3, $$M' OR ''=''$$, 1900, 1999))
     AS runs(run_no, sex, first_year, last_year)
JOIN students s ON s.sex = runs.sex AND year(s.birthday) BETWEEN first_year AND last_year
LEFT JOIN rooms r ON r.id = s.room
"""

_OVERVIEW = """
SELECT {n} AS run_no, r.id, r.name, count(s.id) AS students_count, max(s.birthday) AS latest_birthday
FROM rooms_{n} r LEFT JOIN students_{n} s ON s.room = r.id GROUP BY r.id, r.name
"""

QUERY_LOADED_TABLES = f"""
WITH {STORED_TABLES},
{TABLES_AFTER_LOAD.format(n=1, before=0, chosen="arrived_at < '2025-07-01'")},
{TABLES_AFTER_LOAD.format(n=2, before=1, chosen="arrived_at >= '2025-07-01'")}
{_OVERVIEW.format(n=1)} UNION ALL {_OVERVIEW.format(n=2)}
"""
