"""DuckDB reference query for `changes`, used to compute expected results in tests."""

UPDATE_AND_DELETE_STORED_ROWS = """
WITH kept_students AS (
    SELECT * REPLACE (if(sex IN ('m', 'f', 'M ', 'F '), upper(sex[1]), sex) AS sex)
    FROM students WHERE birthday IS NULL OR birthday <= '2026-01-01'
), counted AS (
    SELECT rooms.*, (SELECT count(*) FROM kept_students WHERE room = rooms.id) AS occupants FROM rooms
), shared AS (
    SELECT * FROM counted WHERE occupants >= 2 OR EXISTS (SELECT 1 FROM counted WHERE occupants = 1)
)
SELECT 'students' AS entity, * FROM kept_students
UNION ALL BY NAME
SELECT 'rooms' AS entity, id, if((SELECT max(length(name)) FROM shared) > 249, name, name || ' annex') AS name
FROM shared WHERE occupants > 0
"""
