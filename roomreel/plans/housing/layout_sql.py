"""DuckDB reference query used by the tests to verify `layout`."""

STUDENTS_LAYOUT_BY_ROOM = """
SELECT *, row_number() OVER (PARTITION BY room ORDER BY birthday NULLS LAST, id) AS place FROM students
"""
