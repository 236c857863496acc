"""DuckDB reference queries used by the tests to verify `people`."""

from roomreel.plans.housing.intake_sql import CHECKED_RECORDS

DUPLICATE_ENROLMENTS = """
SELECT id, min(id) OVER person AS person_id, count(*) OVER person AS enrolments
FROM (SELECT id, birthday::DATE AS born, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS key FROM students)
WHERE born IS NOT NULL AND key <> ''
WINDOW person AS (PARTITION BY born, key)
QUALIFY enrolments > 1
"""

STUDENT_ROOM_HISTORY = f"""
WITH {CHECKED_RECORDS},
moves AS (
    SELECT *, room IS DISTINCT FROM lag(room) OVER (PARTITION BY id ORDER BY arrived_at, record_id) AS moved
    FROM valid WHERE entity = 'students'
), numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY id ORDER BY arrived_at, record_id))::BIGINT AS stay_no FROM moves
)
SELECT id, stay_no, room, min(arrived_at) AS valid_from,
       lead(min(arrived_at)) OVER (PARTITION BY id ORDER BY stay_no) AS valid_to, count(*) AS records
FROM numbered GROUP BY id, stay_no, room
"""
