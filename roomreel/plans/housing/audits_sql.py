"""DuckDB reference queries for `audits`, used to compute expected results in tests."""

from roomreel.plans.housing.loads_sql import ALL_LOADED

_OUTCOMES = f"""{ALL_LOADED},
kept AS (
    SELECT 'rooms' AS entity, * FROM rooms_1 UNION ALL BY NAME SELECT 'students' AS entity, * FROM students_1
), outcomes AS (
    SELECT v.record_id, v.entity, v.id, v.room, k.record_id AS kept_record_id,
           CASE WHEN k.id IS NULL OR k.record_id > v.record_id THEN 'orphan'
                WHEN k.record_id = v.record_id THEN 'inserted' ELSE 'duplicate' END AS outcome,
           list_where(['name', 'birthday', 'sex', 'room'],
                      [v.name IS DISTINCT FROM k.name, v.birthday IS DISTINCT FROM k.birthday,
                       v.sex IS DISTINCT FROM k.sex, v.room IS DISTINCT FROM k.room]) AS differing
    FROM valid v LEFT JOIN kept k ON k.entity = v.entity AND k.id = v.id
)"""

DUPLICATE_RECORD_AUDIT = f"""
WITH {_OUTCOMES}
SELECT record_id, entity, id, kept_record_id, differing FROM outcomes WHERE outcome = 'duplicate'
"""

ORPHAN_STUDENT_RECORDS = f"""
WITH {_OUTCOMES}
SELECT record_id, id, room, kept_record_id AS replaced_by FROM outcomes WHERE outcome = 'orphan'
"""

LOAD_COUNTERS = f"""
WITH {_OUTCOMES}
SELECT c.entity, file_id, count(*) AS read_count,
       count(*) FILTER (len(faults) > 0) AS rejected_count, count(*) FILTER (len(faults) = 0) AS valid_count,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_count,
       count(*) FILTER (outcome = 'orphan') AS orphan_count,
       count(*) FILTER (outcome = 'inserted') AS inserted_count
FROM checked c LEFT JOIN outcomes USING (record_id)
GROUP BY c.entity, file_id
"""
