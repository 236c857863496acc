"""DuckDB reference query used by the tests to verify `lookups`."""

from roomreel.plans.housing.loads_sql import LOAD_STUDENTS

INDEXED_STUDENT_LOOKUPS = f"""
WITH loaded AS MATERIALIZED (SELECT * EXCLUDE (record_id) FROM ({LOAD_STUDENTS}))
SELECT 'born' AS lookup, * FROM loaded WHERE birthday >= '2003-01-01' AND birthday < '2003-04-01'
UNION ALL SELECT 'no_birthday', * FROM loaded WHERE birthday IS NULL
UNION ALL SELECT 'female', * FROM loaded WHERE sex = 'F'
"""
