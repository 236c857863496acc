"""Verify that results stay correct when every task reading an input table fails midway and is retried."""

import pytest

from roomreel.plans import table_exports, table_exports_sql
from roomreel.plans.housing import layout, layout_sql, loads, loads_sql
from roomreel.plans.rentals import fact_table, fact_table_sql
from roomreel.sources.dataset import SCHEMAS, read_table
from tests.support import assert_matches_sql, fail_first_task_attempt

REFERENCE_SQL = {
    loads.load_students: loads_sql.LOAD_STUDENTS,
    layout.students_layout_by_room: layout_sql.STUDENTS_LAYOUT_BY_ROOM,
    table_exports.export_students_xml: table_exports_sql.EXPORT_STUDENTS_XML,
    fact_table.rental_fact_table: fact_table_sql.RENTAL_FACT_TABLE,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, awkward, job):
    source = {
        name: fail_first_task_attempt(read_table(spark, awkward, name))
        for name in SCHEMAS
    }
    assert_matches_sql(job(spark, source), REFERENCE_SQL[job], awkward)
