"""DuckDB reference queries used by the tests to verify the final results of the `housing` streams."""

from roomreel.plans.housing.intake_sql import CHECKED_RECORDS
from roomreel.plans.housing.reports_sql import ROOMS_WITH_MIXED_SEXES, ROOM_PROFILE

INTAKE_QUALITY = f"""
WITH {CHECKED_RECORDS}
SELECT entity, arrived_at::DATE AS arrival_day, count(*) AS records, count(*) FILTER (len(faults) > 0) AS rejected,
       count(*) FILTER (faults = ['not_object']) AS not_objects, rejected / records AS reject_rate
FROM checked GROUP BY entity, arrival_day
"""

ROOM_STATISTICS = f"""
SELECT id, students_count, average_age, (max_age - min_age)::DOUBLE AS age_difference,
       id IN (SELECT id FROM ({ROOMS_WITH_MIXED_SEXES})) AS mixed
FROM ({ROOM_PROFILE})
"""
