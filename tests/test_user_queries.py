from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from roomreel.plans.batch import run_query_file
from roomreel.plans.housing import reports, user_queries
from roomreel.plans.housing.user_queries import housing_sql, run_user_query_file
from roomreel.plans.rentals import user_queries as rental_queries
from roomreel.sources.query_files import read_named_queries, split_named_queries
from tests.support import ts, read_exported_json, ordered, run_sql, tuples

# Configure DuckDB with PostgreSQL null ordering and the normalised rental schema.
NORMALISED_TABLES_SQL = """
SET default_null_order = 'postgres';
WITH category AS (SELECT category_code AS category_id, name FROM main.category),
film_category AS (SELECT film_id, unnest(category_codes) AS category_id FROM film),
customer AS (SELECT customer_id, address_id, active FROM rental_customer),
address AS (SELECT DISTINCT address_id, city_id FROM rental_customer),
payment AS (SELECT DISTINCT * FROM main.payment)
"""


@pytest.fixture
def session(spark, awkward):
    return housing_sql(spark, awkward, as_of=reports.AS_OF)


def as_floats(rows):
    return [
        tuple(
            round(float(value), 6) if isinstance(value, Decimal | float) else value
            for value in row
        )
        for row in rows
    ]


def test_splits_query_file_at_name_markers():
    text = "SELECT 0\n-- @a\nfirst\n  -- @ b \r\n\n-- @c\n-- note\nSELECT 1; -- @no\n-- @a\r\nsecond\r\n-- @last"
    assert list(split_named_queries(text).items()) == [
        ("a", "second"),
        ("b", ""),
        ("c", "-- note\nSELECT 1; -- @no"),
        ("last", ""),
    ]


@pytest.mark.parametrize(
    "query, expected",
    [
        ("SELECT room FROM students ORDER BY room LIMIT 1;", -7),
        (
            "SELECT room FROM students ORDER BY (room + 1) desc LIMIT 1; -- the end",
            None,
        ),
        ("SELECT room FROM students ORDER BY room DESC NULLS LAST OFFSET 10", -7),
        ("SELECT id FROM students ORDER BY coalesce(sex, NULL) DESC, birthday, id", 12),
        (
            "SELECT id FROM (SELECT id, DENSE_RANK() OVER (ORDER BY birthday DESC) r FROM students) s "
            "WHERE r = 1 ORDER BY 1",
            6,
        ),
        (
            "SELECT max(id) OVER (ORDER BY room ROWS UNBOUNDED PRECEDING) FROM students ORDER BY room",
            11,
        ),
        ("SELECT room AS rows FROM students ORDER BY rows DESC", None),
        (
            "SELECT EXTRACT(YEAR FROM AGE(CURRENT_DATE, birthday)) FROM students WHERE id = 4",
            23,
        ),
        ("SELECT date_part('month', age(birthday)) FROM students WHERE id = 4", 11),
        ("SELECT extract(year from age(birthday)) FROM students WHERE id = 7", -4),
        (
            "SELECT EXTRACT(EPOCH FROM (MIN(birthday) - MAX(birthday))) / 3600 FROM students WHERE room = 2",
            Decimal("-9.25"),
        ),
        (
            r"SELECT 'it''s \n -- ORDER BY (age(x); %s'",
            r"it's \n -- ORDER BY (age(x); %s",
        ),
        ('SELECT "odd "" name" FROM (SELECT 1.5e1 AS "odd "" name") /* ( */', 15.0),
        (
            "SELECT 2.5::numeric + CAST('1' AS int8) + 0.25::numeric(3, 1)",
            Decimal("3.8"),
        ),
        ("SELECT CAST(1 AS double precision)::text || 2::varchar", "1.02"),
        ("SELECT TIMESTAMP '2024-03-10 02:30'", ts("2024-03-10 02:30")),
        (
            "SELECT date_trunc('hour', TIMESTAMP '2024-03-10 02:30')",
            ts("2024-03-10 02:00"),
        ),
        ("SELECT -7 / 2 || ' ' || 100 / 7 / 2 FROM rooms WHERE id / 2.0 = 0.5", "-3 7"),
        (
            "SELECT id / 5 * 5 FROM students GROUP BY id / 5 * 5 ORDER BY id / 5 * 5 DESC",
            10,
        ),
        ("SELECT 100.0 * COUNT(room) / 8 FROM students", Decimal("137.5")),
        (
            "SELECT EXTRACT(YEAR FROM birthday) / 4 FROM students WHERE id = 9 / 2",
            500.5,
        ),
        ("SELECT 2.5::int * 10 + CAST(-0.7 AS bigint)", 29),
        (
            "SELECT EXTRACT(DOW FROM DATE '2026-01-04') * 10 + date_part('isodow', DATE '2026-01-04')",
            7,
        ),
        (
            "SELECT concat(id, sex, '!', log(100), strpos(name, 'o')) FROM students WHERE id = 5",
            "5!2.02",
        ),
        (
            "SELECT to_char(birthday, 'DD Mon YYYY, HH24:MI:SS') FROM students WHERE id = 4",
            "01 Jan 2002, 09:15:00",
        ),
        (
            "SELECT id FROM students WHERE name ~ '^Ada' AND name !~ 'll$' ORDER BY sex FETCH FIRST 1 ROW ONLY",
            3,
        ),
        (
            "SELECT string_agg(name, '+' ORDER BY sex DESC) FROM students WHERE room = 2",
            "Bo\t+Bo",
        ),
        ("SELECT DATE '2026-01-10' - DATE '2026-01-01'", 9),
        (
            "SELECT (CURRENT_DATE - s.birthday::date) / 7 - id FROM students s WHERE id = 5 - 1",
            1248,
        ),
        (
            "SELECT max(birthday::date) - min(birthday)::date - 1 FROM students "
            "WHERE room = 2 HAVING -1 < count(*) - 1",
            -1,
        ),
        (
            "SELECT CURRENT_DATE - 1 FROM rooms WHERE CURRENT_DATE - DATE '2025-12-01' > id - 2",
            date(2025, 12, 31),
        ),
        (
            "SELECT ltrim('00120', '0') || rtrim('Room #1##', '#') || btrim('xyax', 'yx')",
            "120Room #1a",
        ),
        ("SELECT CASE WHEN true THEN CURRENT_DATE - DATE '2025-12-01' END - 1", 30),
        ("SELECT 1 - 2 ^ 3 * 2", -15),
        ("SELECT (array_agg(id ORDER BY id DESC))[1] FROM students WHERE room = 2", 5),
        ("SELECT array_agg(sex) FROM students WHERE id = 5", [None]),
        ("SELECT coalesce((ARRAY[7, 8])[0], (ARRAY[7, 8])[3], (ARRAY[7, 8])[2])", 8),
        ("SELECT regexp_replace('a-b-c', '-', '+')", "a+b-c"),
        (
            r"SELECT regexp_replace('a-B-c', '([ab])-', '\1$', 'gi') || '${x}'",
            "a$B$c${x}",
        ),
        (
            "SELECT left('abcde', -1) || '|' || right('abcde', -2) || '|' || left('ab', -3)",
            "abcd|cde|",
        ),
        (
            "SELECT substr('abcde', 0, 3) || '|' || substring('abcde' FROM -1) || '|' || substr('abcde', -3, 2)",
            "ab|abcde|",
        ),
        ("SELECT 'abcdef'::varchar(3) || CAST(12345 AS character varying(2))", "abc12"),
        ("SELECT 2.5::smallint", 3),
        ("SELECT to_char(TIMESTAMP '2026-01-20 15:04', 'HH:MI pm')", "03:04 pm"),
        (
            "SELECT to_char(DATE '2026-05-02', 'Month YYYY, FMDay FMDD MON')",
            "May       2026, Saturday 2 MAY",
        ),
        ("SELECT to_date('20.01.2026', 'DD.MM.YYYY')", date(2026, 1, 20)),
        (
            "SELECT to_timestamp('2026-01-20 15:04', 'YYYY-MM-DD HH24:MI')",
            ts("2026-01-20 15:04"),
        ),
        (
            "SELECT EXTRACT(EPOCH FROM TIMESTAMP '1970-01-02 00:00:00.5') + EXTRACT(EPOCH FROM DATE '1970-01-02')",
            172800.5,
        ),
        ("SELECT EXTRACT(DAY FROM AGE(DATE '2001-04-10', DATE '1957-06-13'))", 27),
        (
            "SELECT EXTRACT(DAY FROM AGE(TIMESTAMP '2026-01-01 12:00', DATE '2026-03-05'))",
            -3,
        ),
        ("SELECT trunc(-2.7) + trunc(1.239, 2)", Decimal("-0.77")),
        ("SELECT 'Ada' ~* '^a' AND 'Ada' !~* '^b' AND NOT 'Ada' ~ '^a'", True),
        (
            "SELECT count(*) FROM students WHERE id = ANY(ARRAY[1, 2, 99]) AND id <> ALL(SELECT 2)",
            1,
        ),
        ("SELECT string_to_array('a.b..c', '.')", ["a", "b", "", "c"]),
        (
            "WITH t(a) AS (SELECT 3) SELECT sum(a) FILTER (WHERE a > 1) - b FROM t, (VALUES (1)) v(b) GROUP BY b",
            2,
        ),
    ],
)
def test_translation_preserves_postgres_semantics(session, query, expected):
    assert tuples(session.query(query))[0] == (expected,)


def test_unaliased_columns_use_postgres_default_names(session):
    assert session.query(
        'SELECT id + 1, upper(name), id, 2 AS "a b" FROM rooms'
    ).columns == ["?column?", "upper", "id", "a b"]


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW rooms",
        "SELECT 1; DROP VIEW rooms",
        "SELECT 1) UNION (SELECT 2",
        "SELECT (1",
        ";",
    ],
)
def test_rejects_sql_that_is_not_a_single_query(session, text):
    with pytest.raises((AnalysisException, ValueError)):
        session.query(text)
    assert session.query("SELECT COUNT(*) FROM rooms").first().asDict() == {"count": 7}


def test_parameters_are_bound_as_typed_values(session):
    positional_df = session.query(
        "SELECT id FROM students WHERE birthday = %s AND id %% 2 = %s",
        [ts("2002-01-01 09:15"), 0],
    )
    assert tuples(positional_df) == [(4,)]
    assert (
        session.query(
            "SELECT id FROM students WHERE sex = %(sex)s", {"sex": "M' OR ''=''"}
        ).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="born_before"):
        session.query(
            user_queries.STUDENT_SEARCH, {"sex": "F", "born_from": date(2000, 1, 1)}
        )


def test_query_does_not_modify_caller_spark_session(spark, session):
    assert session.query("SELECT * FROM rooms").sparkSession is spark
    assert not spark.catalog.tableExists("rooms")
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
def test_room_report_queries_match_report_functions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    session = housing_sql(spark, data_dir, reports.AS_OF)
    for name, sql in read_named_queries(spark, user_queries.ROOM_REPORTS_FILE).items():
        assert ordered(session.query(sql)) == ordered(
            getattr(reports, name)(spark, data_dir)
        )


def test_housing_example_exports_match_postgres_semantics(spark, supplied, tmp_path):
    status_df = run_user_query_file(spark, supplied, output=str(tmp_path))
    row_counts = dict(tuples(status_df.select("query_name", "row_count")))
    for name, sql in read_named_queries(
        spark, user_queries.EXAMPLE_QUERIES_FILE
    ).items():
        fixed_date_sql = sql.replace("CURRENT_DATE", "TIMESTAMP '2026-01-01'")
        expected = tuples(
            run_sql(f"SET default_null_order = 'postgres'; {fixed_date_sql}", supplied)
        )
        assert as_floats(
            row.values() for row in read_exported_json(tmp_path / f"{name}.json")
        ) == as_floats(expected)
        assert row_counts[name] == len(expected)


@pytest.mark.parametrize(
    "text",
    [
        """
        SELECT * FROM (
            SELECT customer_id, DENSE_RANK() OVER (ORDER BY SUM(amount) DESC) AS rank
            FROM customer LEFT JOIN rental USING (customer_id) LEFT JOIN payment USING (rental_id) GROUP BY customer_id
        ) spenders WHERE rank <= 2 ORDER BY rank, customer_id
        """,
        """
        SELECT title, COUNT(DISTINCT actor_id), DENSE_RANK() OVER (ORDER BY COUNT(DISTINCT actor_id) DESC)
        FROM film LEFT JOIN film_actor USING (film_id) GROUP BY title ORDER BY 2 DESC, title
        """,
        "SELECT title FROM film LEFT JOIN film_actor USING (film_id) GROUP BY title ORDER BY COUNT(actor_id) DESC, 1",
        """
        SELECT city, SUM(EXTRACT(EPOCH FROM (return_date - rental_date)) / 60) AS minutes
        FROM city LEFT JOIN address USING (city_id) LEFT JOIN customer USING (address_id)
        LEFT JOIN rental USING (customer_id) WHERE city LIKE '%v%' OR city LIKE '%e' GROUP BY city ORDER BY 2 DESC, 1
        """,
    ],
    ids=[
        "null sums rank first",
        "ranked distinct counts",
        "sorted by an aggregate",
        "summed intervals",
    ],
)
def test_ranked_aggregates_over_outer_joins_match_postgres_semantics(
    spark, awkward, text
):
    actual = tuples(rental_queries.rental_sql(spark, awkward).query(text))
    assert as_floats(actual) == as_floats(
        tuples(run_sql(NORMALISED_TABLES_SQL + text, awkward))
    )


def test_order_by_aggregate_with_window_function_raises_analysis_exception(session):
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        session.query(
            "SELECT room, RANK() OVER (ORDER BY room) FROM students GROUP BY room ORDER BY COUNT(sex)"
        )


def test_rental_examples_use_normalised_schema(spark, supplied, tmp_path):
    rental_queries.run_rental_query_file(spark, supplied, output=str(tmp_path))
    for name, sql in read_named_queries(
        spark, rental_queries.EXAMPLE_QUERIES_FILE
    ).items():
        actual = as_floats(
            row.values() for row in read_exported_json(tmp_path / f"{name}.json")
        )
        assert actual == as_floats(
            tuples(
                run_sql(
                    f"{NORMALISED_TABLES_SQL} SELECT * FROM ({sql.rstrip(';')})",
                    supplied,
                )
            )
        )


def test_failed_queries_are_recorded_and_preserve_previous_exports(session, tmp_path):
    query_file = tmp_path / "queries.sql"
    output_dir = tmp_path / "out"
    query_file.write_text("-- @ratio\nSELECT 1 AS ratio")
    run_query_file(session, str(query_file), str(output_dir), "Json")
    query_file.write_text(
        "-- @typo\nSELEC 1\n-- @ratio\nSELECT 1 / (id - 1) FROM rooms\n"
        "-- @../escape\nSELECT 1\n-- @fine\nSELECT * FROM rooms"
    )
    run = run_query_file(session, str(query_file), str(output_dir), "Json")

    assert ordered(
        run.statuses().select("position", "status", "output_name", "row_count")
    ) == [
        *((position, "failed", None, None) for position in (1, 2, 3)),
        (4, "ok", "fine.Json", 7),
    ]
    assert "DIVIDE_BY_ZERO" in run.errors["ratio"]
    assert sorted(path.name for path in tmp_path.rglob("*.Json")) == [
        "fine.Json",
        "ratio.Json",
    ]
    assert read_exported_json(output_dir / "ratio.Json") == [{"ratio": 1}]


def test_writer_failure_is_recorded_with_root_cause(session, tmp_path):
    (tmp_path / "queries.sql").write_text("-- @rooms\nSELECT id + 1 FROM rooms")
    (tmp_path / "a file").touch()
    run = run_query_file(
        session, str(tmp_path / "queries.sql"), str(tmp_path / "a file"), "xml"
    )
    assert "not a directory" in run.errors["rooms"]


def test_reads_named_queries_from_directory_of_sql_files(spark, tmp_path):
    (tmp_path / "b.sql").write_text("-- @first\nSELECT 1\n-- @second\nSELECT 2")
    (tmp_path / "a_report.sql").write_text("-- a note\nSELECT 0;\n")
    (tmp_path / "notes.txt").write_text("no query")
    queries = read_named_queries(spark, str(tmp_path))
    assert list(queries.items()) == [
        ("a_report", "-- a note\nSELECT 0;"),
        ("first", "SELECT 1"),
        ("second", "SELECT 2"),
    ]


def test_missing_query_file_logs_warning_and_returns_empty_result(
    spark, awkward, tmp_path, caplog
):
    assert (
        run_user_query_file(spark, awkward, str(tmp_path / "absent.sql")).count() == 0
    )
    assert "no query file" in caplog.text
