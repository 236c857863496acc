"""Value-level tests for type coercion and validation. The malformed JSON is synthetic test data."""

import json
import random

import pytest
from pyspark.sql.functions import col

from roomreel.functions.coercion import Choice, Integer, Text, Timestamp
from roomreel.operators.validation import (
    coerce_fields,
    is_valid,
    profile_keys,
    validate,
)
from roomreel.plans.housing.records import FIELDS
from tests.awkward_rows import BEYOND_PARSER_LIMITS
from tests.support import ts, create_df, ordered

INTEGER_CASES = {
    **dict.fromkeys(
        [
            "7",
            "7.0",
            "7e0",
            "0.7E+1",
            '"7"',
            '" +07 "',
            '"7.00"',
            r'"\t7\r\n"',
            r'"\u0037"',
        ],
        7,
    ),
    **{
        "true": 1,
        "false": 0,
        "-0": 0,
        '"-0.0"': 0,
        "2147483647": 2**31 - 1,
        '"-2147483648"': -(2**31),
    },
    **{"1e9": 10**9, "1.2345678e7": 12345678, f'"{"0" * 60}5"': 5},
    **dict.fromkeys(
        ["2147483648", '"-2147483649"', "1e10", "1e400", "9" * 50, f'"{"9" * 400}"'],
        "limit",
    ),
    **dict.fromkeys(
        ["1.5", "1.00000000000000000001", "1e-7", "12345678.5e0", "3000000000.5"],
        "invalid",
    ),
    **dict.fromkeys(
        ["1e-400", "7.0000000000000000001e0", f"{'1' * 40}.5", f"1e-{'9' * 5000}"],
        "invalid",
    ),
    **dict.fromkeys(["9" * 1001, f"-1e{'9' * 5000}"], "limit"),
    **{f"7.{'0' * 2000}": 7, f"7{'0' * 900}e-900": 7, "0e999": 0, "-2.5E1": -25},
    **dict.fromkeys(
        [
            '"7."',
            '"7e0"',
            '""',
            '"1_000"',
            '"٧"',
            '"true"',
            '"7d"',
            '"Infinity"',
            r'"\u00a07"',
        ],
        "invalid",
    ),
    **dict.fromkeys(["[7]", '{"a": 1, "a": 2}'], "invalid"),
    "null": "missing",
}

TIMESTAMP_CASES = {
    **dict.fromkeys(
        ['"2011-08-22"', '"2011-08-22T00:00"', '"2011-08-22 00:00:00.000"'],
        ts("2011-08-22"),
    ),
    **dict.fromkeys(
        [
            '"2011-08-22T00:00Z"',
            '"2011-08-22T05:45+05:45"',
            '"2011-08-21 20:30:00-0330"',
        ],
        ts("2011-08-22"),
    ),
    **dict.fromkeys(
        ["1313971200", "1313971200000", '"+1313971200.0"', "1.3139712e9"],
        ts("2011-08-22"),
    ),
    '"2011-08-22T00:00-00:30"': ts("2011-08-22 00:30"),
    '"2011-08-22T10:00:00.9999999999999"': ts("2011-08-22 10:00:00.999999"),
    '"2021-03-14T02:30:00"': ts("2021-03-14 02:30"),
    '"1582-10-10"': ts("1582-10-10"),
    '"0001-01-01"': ts("0001-01-01"),
    '"2011"': ts("1970-01-01 00:33:31"),
    "-0.5": ts("1969-12-31 23:59:59.5"),
    "0.0000016": ts("1970-01-01 00:00:00.000002"),
    "20000000000": ts("2603-10-11 11:33:20"),
    "20000000000.5": ts("1970-08-20 11:33:20.0005"),
    "-20000000001": ts("1969-05-14 12:26:39.999"),
    "253402300799999": ts("9999-12-31 23:59:59.999"),
    **dict.fromkeys(
        [
            "253402300800000",
            "-62135596800001",
            "999999999999999",
            "1e18",
            "1e400",
            "true",
            "[1]",
        ],
        "invalid",
    ),
    **dict.fromkeys(
        [
            '"2011-02-30"',
            '"2011-8-2"',
            '"22.08.2011"',
            '" 2011-08-22"',
            r'"2011-08-22\n"',
        ],
        "invalid",
    ),
    **dict.fromkeys(
        [
            '"2011-08-22T10"',
            '"2011-08-22T24:00"',
            '"2011-08-22T10:00:60"',
            '"2011-08-22Z"',
        ],
        "invalid",
    ),
    **dict.fromkeys(
        [
            '"2011-08-22+01:00"',
            '"2011-08-22T10:00+24:00"',
            '"2011-08-22T10:00+01"',
            '""',
        ],
        "invalid",
    ),
    **dict.fromkeys(
        [
            '"0000-12-31"',
            '"0001-01-01T00:00+01:00"',
            '"9999-12-31T23:30-01:00"',
            '"5."',
        ],
        "invalid",
    ),
    "null": "missing",
}

TEXT_CASES = {
    '""': "",
    '" a "': " a ",
    r'"🦉🦉\ud83e\udd89"': "🦉🦉🦉",
    '"abcd"': "limit",
    "5": "invalid",
    "true": "invalid",
}

CHOICE_CASES = {
    '"M"': "M",
    **dict.fromkeys(['"m"', '"F "', "1", '["M"]'], "invalid"),
    "null": "missing",
}


def create_payloads_df(spark, payloads):
    return create_df(
        spark, "record_id bigint, payload string", list(enumerate(payloads))
    )


@pytest.mark.parametrize(
    "field_type, cases",
    [
        (Integer(), INTEGER_CASES),
        (Timestamp(), TIMESTAMP_CASES),
        (Text(3), TEXT_CASES),
        (Choice(("M", "F")), CHOICE_CASES),
    ],
    ids=["integer", "timestamp", "text", "choice"],
)
def test_coerce_fields_returns_typed_value_or_error_status(spark, field_type, cases):
    coerced_df = coerce_fields(
        create_payloads_df(spark, [f'{{"x": {value}}}' for value in cases]),
        {"x": field_type},
    )
    rows = ordered(coerced_df.select("record_id", "x_status", "x"))
    assert {
        text: value if status == "ok" else status
        for text, (_, status, value) in zip(cases, rows)
    } == cases
    assert all(value is None for _, status, value in rows if status != "ok")


def test_validate_requires_single_well_formed_json_object(spark):
    valid_json = '{"id": 1, "name": "a"}'
    valid_payloads = [
        valid_json,
        f" \r\n{valid_json}\t",
        '{"id": "x", "name": "a", "id": 1, "more": {"k": 1, "k": [null, {}]}}',
    ]
    invalid_payloads = [
        "",
        "7",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json.replace('"', "'"),
        valid_json[:-1] + ",}",
        "\ufeff" + valid_json,
    ]
    invalid_payloads += [
        valid_json + suffix
        for suffix in (" x", ",", "]", ",0]", valid_json, "," + valid_json, " // note")
    ]
    invalid_payloads += [
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": +1}',
        "{id: 1}",
        '{"name": "a\tb"}',
        r'{"more": "\q"}',
    ]
    validated_df = validate(
        create_payloads_df(spark, valid_payloads + invalid_payloads), FIELDS["rooms"]
    )
    faults = [
        record_faults
        for _, record_faults in ordered(validated_df.select("record_id", "faults"))
    ]
    assert faults == [[]] * len(valid_payloads) + [["not_object"]] * len(
        invalid_payloads
    )


def test_validates_and_profiles_records_exceeding_spark_parser_limits(spark):
    valid_payloads = [
        f'{{"id": "x", {extra_field}, "name": "é", "id": 1}}'
        for extra_field in BEYOND_PARSER_LIMITS
    ]
    nested_field = BEYOND_PARSER_LIMITS[1]
    invalid_payloads = [
        f"{{{nested_field}]}}",
        f"{{{nested_field}}} x",
        f"[{{{nested_field}}}]",
        f"{{{nested_field}, 'a': 1}}",
        f"{{{nested_field}}}{{}}",
    ]
    invalid_payloads += [
        "{" + nested_field.replace("[]", fragment) + "}"
        for fragment in ("[1,]", "[NaN]", "[}", '["]', '["\t"]')
    ]
    validated_df = validate(
        create_payloads_df(spark, valid_payloads + invalid_payloads), FIELDS["rooms"]
    )
    actual = [
        row[1:]
        for row in ordered(validated_df.select("record_id", "id", "name", "faults"))
    ]
    assert actual == [(1, "é", [])] * len(valid_payloads) + [
        (None, None, ["not_object"])
    ] * len(invalid_payloads)

    keys = ordered(
        profile_keys(
            create_payloads_df(spark, [*valid_payloads[:2], "{}", *invalid_payloads])
        )
    )
    assert [row for row in keys if row[1] not in ("id", "name")] == [
        (0, "digits", "number"),
        (1, "levels", "array"),
    ]
    assert len(keys) == 6


def test_faults_are_reported_in_field_order(spark):
    validated_df = validate(
        create_payloads_df(spark, ['{"sex": "x", "Room": 1, "id": 1e30, "name": ""}']),
        FIELDS["students"],
    )
    assert validated_df.first().faults == [
        "id:limit",
        "birthday:missing",
        "sex:invalid",
        "room:missing",
    ]


def test_filter_after_validation_does_not_reparse_json(spark):
    payloads_df = spark.range(1).select(col("id").cast("string").alias("payload"))
    plan = (
        validate(payloads_df, FIELDS["students"])
        .filter(is_valid())
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("parseJson") == 1


def test_parsing_paths_agree_with_each_other_and_python_json(spark):
    """Padding makes a record too long for the fast path, and an exponent routes it to the exact parser."""
    rng = random.Random(6)
    edge_case_values = [
        *INTEGER_CASES,
        *TIMESTAMP_CASES,
        *TEXT_CASES,
        *CHOICE_CASES,
        r'"\ud83e\udd89"',
        r'"é\/\"\\"',
        "-0",
        "1e5",
        "false",
    ]
    default_values = {
        "id": "7",
        "name": '"Ada"',
        "birthday": '"2001-02-03"',
        "sex": '"F"',
        "room": "1",
        r"\u0069d": "8",
    }
    payloads = []
    for _ in range(3000):
        keys = rng.choices([*default_values], k=rng.randint(0, 9))
        members = (
            f'"{key}": {default_values[key] if rng.random() < 0.85 else rng.choice(edge_case_values)}'
            for key in keys
        )
        payload = "{" + ",\n".join(members) + "}"
        offset = rng.randrange(len(payload))
        mutated_payload = (
            payload[:offset]
            + rng.choice(["", *'",:{}\\0\t'])
            + payload[offset + rng.randint(0, 1) :]
        )
        payloads.append(payload if rng.random() < 0.6 else mutated_payload)

    def validate_payloads(padding, prefix="{"):
        modified_payloads = [
            (prefix + payload[1:] if payload.startswith('{"') else payload) + padding
            for payload in payloads
        ]
        return ordered(
            validate(
                create_payloads_df(spark, modified_payloads), FIELDS["students"]
            ).drop("payload")
        )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    baseline_rows = validate_payloads("")
    assert (
        baseline_rows
        == validate_payloads(" " * 2000)
        == validate_payloads("", prefix='{"rounded": 1e0, ')
    )
    assert [row[-1] != ["not_object"] for row in baseline_rows] == [
        is_json_object(payload) for payload in payloads
    ]
