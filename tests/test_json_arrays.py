"""Compare the parallel JSON array reader with Python's JSON parser. The malformed files are synthetic."""

import json
import random

import pytest

from roomreel.plans.housing.intake import list_delivered_names
from roomreel.sources import json_arrays
from roomreel.sources.json_arrays import HIDDEN, OVERSIZED, read_json_arrays
from tests.awkward_rows import BEYOND_PARSER_LIMITS
from tests.support import ordered, count_rows_scanned, settings

HANDWRITTEN_FILES = [
    *[
        b"[]",
        b" [ \n ] \n",
        b"[{}]",
        b'[{"a":"}"},{"a":"\\"}{"} , {"a":"\\\\"}]\r\n',
        b'[{"a":[{"b":{}},[]]}]',
    ],
    *[
        b"",
        b" ",
        b"{}",
        b"[",
        b"]",
        b"}",
        b"[{}",
        b"[{},]",
        b"[,{}]",
        b"[{}{}]",
        b"[{}]}",
        b"[{}]]",
        b"[{}] x",
        b"[]}",
    ],
    *[b"[{}][{}]", b"[{}],[{}]", b",{}]", b"[{}[{}]"],
    *[b"[[{}]]", b"[7]", b"[{},7]", b"[null,{}]", b'["{}"]', b"[{'a':1}]"],
    *[
        b'[{"a":"\xff"}]',
        b"\xef\xbb\xbf[{}]",
        b'[{"a":"b}]',
        b'[{"a":NaN}]',
        b'[{"a":"\\}"}]',
        b'[{"a":"\n"}]',
    ],
]


def random_files(count):
    rng = random.Random(5)

    def random_string():
        return "".join(rng.choices('{}[]",:\\ é🦉\n', k=rng.randint(0, 9)))

    def random_value(depth):
        kind = rng.randrange(4 if depth < 3 else 2)
        if kind < 2:
            return random_string() if kind else rng.randint(0, 99)
        return (
            random_record(depth + 1)
            if kind == 2
            else [random_value(depth + 1) for _ in range(rng.randint(0, 2))]
        )

    def random_record(depth):
        return {random_string(): random_value(depth) for _ in range(rng.randint(0, 3))}

    for _ in range(count):
        records = [random_record(0) for _ in range(rng.randint(0, 6))]
        content = json.dumps(
            records, ensure_ascii=False, indent=rng.choice([None, 1])
        ).encode()
        drop_offset = rng.randrange(len(content))
        yield (
            content
            if rng.random() < 0.6
            else content[:drop_offset] + content[drop_offset + 1 :]
        )


def reference_parse(content):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(content.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list)
        and all(isinstance(element, dict) for element in parsed)
        else None
    )


@pytest.mark.parametrize("block_bytes", [23, 2**27])
def test_readability_and_elements_match_python_parser_across_split_boundaries(
    spark, tmp_path, block_bytes
):
    contents = [*HANDWRITTEN_FILES, *random_files(80)]
    input_dir = tmp_path / "with space & 100%"
    input_dir.mkdir()
    for index, content in enumerate(contents):
        (input_dir / f"{index:03d}.json").write_bytes(content)

    split_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, split_conf | {"spark.sql.files.maxPartitionNum": 16}):
        arrays = read_json_arrays(spark, str(input_dir))
    elements_by_file = {
        file_id: [] if readable else None
        for file_id, readable in ordered(arrays.files.select("file_id", "readable"))
    }
    for file_id, position, payload in ordered(
        arrays.elements.select("file_id", "position", "payload")
    ):
        elements_by_file[file_id].append(json.loads(payload))
        assert position == len(elements_by_file[file_id])
        assert payload.encode() in contents[file_id - 1]
    assert dict(zip(contents, elements_by_file.values(), strict=True)) == {
        content: reference_parse(content) for content in contents
    }


def test_oversized_element_marks_only_its_file_unreadable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_arrays, "MAX_ELEMENT_BYTES", 200)
    (tmp_path / "a.json").write_text(json.dumps([{"name": "x" * 20}] * 100))
    (tmp_path / "b.json").write_text(json.dumps([{}, {"name": "x}" * 1000}, {}]))
    (tmp_path / "c.json").write_text(json.dumps([{}, {"name": "x" * 1000}, {}]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 100,
            "spark.sql.files.maxPartitionNum": 16,
        },
    ):
        arrays = read_json_arrays(spark, str(tmp_path))
    assert ordered(arrays.files.select("file_id", "cause")) == [
        (1, None),
        (2, OVERSIZED),
        (3, OVERSIZED),
    ]
    assert arrays.elements.count() == 100


def test_file_validation_needs_no_extra_scan_of_elements(spark, tmp_path):
    """The raw text is scanned twice; parsed elements are scanned for totals and for elements that span splits."""
    (tmp_path / "a.json").write_text(json.dumps([{"id": id} for id in range(5000)]))
    assert (
        count_rows_scanned(spark, lambda: read_json_arrays(spark, str(tmp_path)))
        < 4.5 * 5000
    )


def test_file_stays_readable_when_record_exceeds_spark_parser_limits(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        f"[{','.join(f'{{{member}}}' for member in BEYOND_PARSER_LIMITS)}]"
    )
    assert read_json_arrays(spark, str(tmp_path)).elements.count() == 4


@pytest.mark.parametrize(
    "pattern, held",
    [("", {"_held": HIDDEN}), ("*", {"_held/b.json": None, "_held/_c.json": HIDDEN})],
)
def test_hidden_files_are_reported_except_marker_files(spark, tmp_path, pattern, held):
    for name in (
        "a.json",
        "_late.json",
        "more/.draft.json",
        "_held/b.json",
        "_held/_c.json",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("[{}]")
    (tmp_path / "_SUCCESS").touch()
    file_rows = ordered(
        read_json_arrays(spark, str(tmp_path / pattern)).files.select("path", "cause")
    )
    causes = {path.partition(f"{tmp_path}/")[2]: cause for path, cause in file_rows}
    assert (
        causes
        == {"a.json": None, "_late.json": HIDDEN, "more/.draft.json": HIDDEN} | held
    )


def test_listing_includes_every_element_and_unreadable_file(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[{"name": 1, "name": "last"}, {"name": 5}, {"name": "last"}]'
    )
    (tmp_path / "b.json").write_text('[{"name": "lost"}, 7]')
    listing_df = list_delivered_names(spark, {"rooms": str(tmp_path / "*.json")})
    assert [(path[-6:], *rest) for _, path, *rest in ordered(listing_df)] == [
        ("a.json", 1, True, "last"),
        ("a.json", 2, True, None),
        ("a.json", 3, True, "last"),
        ("b.json", 0, False, None),
    ]
