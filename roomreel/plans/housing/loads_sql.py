"""DuckDB reference queries used by the tests to verify `loads`."""

from roomreel.plans.housing.intake_sql import CHECKED_RECORDS

# CTEs `rooms_0` and `students_0`: the initial table state, before any load.
STORED_TABLES = f"""{CHECKED_RECORDS},
rooms_0 AS (SELECT *, NULL::BIGINT AS record_id FROM rooms),
students_0 AS (SELECT *, NULL::BIGINT AS record_id, 0 AS delivery FROM students)"""

# CTEs `rooms_<n>` and `students_<n>`: state `before` after loading the valid records matching predicate `chosen`.
TABLES_AFTER_LOAD = """
rooms_{n} AS (
    SELECT * FROM rooms_{before}
    UNION ALL
    SELECT id, name, record_id FROM valid
    WHERE entity = 'rooms' AND ({chosen}) AND id NOT IN (SELECT id FROM rooms_{before})
    QUALIFY record_id = min(record_id) OVER (PARTITION BY id)
), students_{n} AS (
    SELECT * FROM students_{before}
    UNION ALL
    SELECT id, name, birthday, sex, room, record_id, {n} FROM valid
    WHERE entity = 'students' AND ({chosen}) AND id NOT IN (SELECT id FROM students_{before})
      AND room IN (SELECT id FROM rooms_{n})
    QUALIFY record_id = min(record_id) OVER (PARTITION BY id)
)"""

ALL_LOADED = (
    f"{STORED_TABLES}, {TABLES_AFTER_LOAD.format(n=1, before=0, chosen='true')}"
)

_DELIVERY = "1 + (arrived_at >= '2025-04-01')::INT + (arrived_at >= '2025-08-01')::INT"

LOAD_ROOMS = f"WITH {ALL_LOADED} SELECT * FROM rooms_1"

LOAD_STUDENTS = f"WITH {ALL_LOADED} SELECT * EXCLUDE (delivery) FROM students_1"

LOAD_STUDENTS_STRICT = f"""
WITH {ALL_LOADED},
fatal AS (
    SELECT file_id, record_id FROM checked
    WHERE entity = 'students' AND CASE
        WHEN len(faults) = 0 THEN room NOT IN (SELECT id FROM rooms_1)
        ELSE NOT regexp_matches(array_to_string(faults, ' '), 'missing|invalid') END
),
{TABLES_AFTER_LOAD.format(n=2, before=0, chosen="entity = 'rooms' OR file_id NOT IN (SELECT file_id FROM fatal)")}
SELECT c.file_id, if(count(f.record_id) > 0, 'refused', 'loaded') AS status, count(f.record_id) AS fatal_records,
       min(f.record_id) AS first_fatal_record, count(s.id) AS inserted
FROM checked c
LEFT JOIN fatal f ON f.record_id = c.record_id
LEFT JOIN students_2 s ON s.record_id = c.record_id
WHERE c.entity = 'students'
GROUP BY c.file_id
"""

LOAD_RESUME_AFTER_STOP = f"""
WITH {STORED_TABLES},
{",".join(TABLES_AFTER_LOAD.format(n=n, before=n - 1, chosen=f"{_DELIVERY} = {n}") for n in (1, 2, 3))}
SELECT * EXCLUDE (record_id) FROM students_3
"""

# Retrying pending orphans is equivalent to retrying all earlier records, since the other records' ids already exist.
# An orphan processed before another record inserts the same id is only marked as a duplicate in the next delivery.
REPLAY_ORPHAN_STUDENTS = f"""
WITH {STORED_TABLES},
{",".join(TABLES_AFTER_LOAD.format(n=n, before=n - 1, chosen=f"{_DELIVERY} <= {n}") for n in (1, 2, 3))},
held AS (
    SELECT v.record_id, v.id, v.room, {_DELIVERY} AS held_in, s.record_id AS winner,
           greatest(coalesce(s.delivery + (s.record_id > v.record_id)::INT, 4), held_in + 1) AS settled_in
    FROM valid v LEFT JOIN students_3 s ON s.id = v.id
    WHERE v.entity = 'students' AND (s.id IS NULL OR (s.delivery, s.record_id) > (held_in, v.record_id))
)
SELECT record_id, id, room, held_in,
       CASE WHEN settled_in > 3 THEN 'waiting' WHEN winner = record_id THEN 'inserted' ELSE 'duplicate' END AS outcome,
       if(settled_in > 3, NULL, settled_in) AS settled_in
FROM held
"""

UPSERT_STUDENTS_LATEST = f"""
WITH {ALL_LOADED},
latest AS (
    SELECT id, name, birthday, sex, room FROM valid
    WHERE entity = 'students' AND room IN (SELECT id FROM rooms_1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, record_id DESC) = 1
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * FROM students
)
SELECT *, if(id IN (SELECT id FROM students), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM students WHERE id NOT IN (SELECT id FROM changed)
"""
