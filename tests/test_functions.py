"""Column expressions and the YAML readers. The broken documents here are made up for the tests."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_json

from modelcensus.functions import collections, times
from modelcensus.functions.strict_json import is_json_array, parse_strict_json
from modelcensus.functions.values import parse_number, version_number
from modelcensus.functions.yaml_documents import (
    feature_spec_fields,
    manifest_fields,
    extract_yaml_fields,
)
from tests.support.brute_force import mapping_in, strict

SCALARS = st.none() | st.booleans() | st.integers(-9, 9) | st.text(max_size=4)
DOCUMENTS = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children),
    max_leaves=8,
)


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate the expression with the inputs as column ``x`` and return the results."""
    df = spark.createDataFrame(
        [(value,) for value in inputs], f"x {data_type}"
    ).coalesce(1)
    return [value for (value,) in df.select(expression).collect()]


def load_mapping(content: bytes | None) -> dict | None:
    """Parse a YAML document by extracting its root as one field. Return None if unreadable."""
    fields = extract_yaml_fields(
        content, lambda doc: {"json": doc.field(doc.text, doc.root)}
    )
    return json.loads(fields["json"]) if fields["readable"] else None


def test_version_number_accepts_only_ascii_integers(spark):
    valid = {"7": 7, "007": 7, " 7 ": 7, "+7": 7, "-7": -7, "9" * 18: int("9" * 18)}
    invalid = dict.fromkeys(
        ["", "v7", "7.0", "7\n", "\t7", "+ 7", "٧", "1_0", "9" * 19]
    )
    cases = valid | invalid
    assert evaluate(spark, version_number("x"), cases) == list(cases.values())


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {"1e-3": 0.001, " 0.001 ": 0.001, "-4": -4.0}
    cases |= dict.fromkeys(["nan", "Infinity", "1e999", "4d", ".5", "5.", "0x1p3", ""])
    assert evaluate(spark, parse_number("x"), cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(DOCUMENTS, max_size=3),
            st.integers(0, 2),
            st.text(' ,]}[1x"', max_size=3),
        ),
        min_size=20,
        max_size=40,
    )
)
def test_is_json_array_matches_strict_python_parser(spark, cases):
    texts = [
        json.dumps(value)[: -trim_count or None] + suffix
        for value, trim_count, suffix in cases
    ]
    texts += [
        "[NaN]",
        "[1,]",
        "['a']",
        "[01]",
        '["\t"]',
        "[1] // note",
        "[1],0]",
        "",
        None,
    ]
    expected = [strict(text, list) is not None for text in texts]
    assert evaluate(spark, is_json_array("x"), texts) == expected


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_duplicate_json_keys_keep_last_value_regardless_of_config(
    spark, configure, allowed
):
    configure({"spark.sql.variant.allowDuplicateKeys": allowed})
    texts = [
        '{"run":{"info":{"run_id":"r"},"x":1,"x":2}}',
        '{"a":1,"b":{"a":2,"a":[{"a":3},{"a":4}]},"\\u0061" :5}',
        '{"a":"}{\\"a\\":","b":"a","a":{"b":1,"b":2,"b":3}}',
    ]
    malformed = ['{"a":1,"a":2', '{"a":01,"a":2}', "{'a':1,'a':2}", '{"a":1,"a":2} 3']
    parsed = evaluate(
        spark, to_json(parse_strict_json("x", "variant")), texts + malformed
    )

    def drop_placeholder_keys(pairs: list) -> dict:
        return {key: value for key, value in pairs if not key.startswith("\0")}

    actual = [
        text and json.loads(text, object_pairs_hook=drop_placeholder_keys)
        for text in parsed
    ]
    assert actual == [*map(json.loads, texts), *[None] * len(malformed)]


@pytest.mark.parametrize(
    ("data_type", "stored", "expected"),
    [
        (
            "array<struct<key:string,value:string>>",
            [("a", "1"), ("b", "x"), ("a", None)],
            '{"a":null,"b":"x"}',
        ),
        ("map<string,string>", {"é": "1"}, '{"é":"1"}'),
        ("string", "a=1", "{}"),
    ],
)
def test_tags_of_any_type_are_normalized_to_map(spark, data_type, stored, expected):
    df = spark.createDataFrame([(stored,), (None,)], f"x {data_type}")
    entries = collections.normalize_tags("x", df.schema["x"].dataType)
    result_df = df.select(collections.map_to_json(collections.entries_to_map(entries)))
    assert [text for (text,) in result_df.collect()] == [expected, "{}"]


@pytest.mark.parametrize(
    ("data_type", "stored", "expected"),
    [("array<string>", ["b", "a", "b"], ["b", "a", "b"]), ("string", "champion", [])],
)
def test_aliases_of_any_type_are_normalized_to_list(spark, data_type, stored, expected):
    df = spark.createDataFrame([(stored,), (None,)], f"x {data_type}")
    result_df = df.select(collections.alias_list("x", df.schema["x"].dataType))
    assert [aliases for (aliases,) in result_df.collect()] == [expected, []]


def test_utc_month_and_quarter_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    july_start_ms = times.epoch_ms(datetime(2025, 7, 1))
    timestamps_ms = [july_start_ms - 1, july_start_ms, -1]
    months = evaluate(spark, times.utc_month("x"), timestamps_ms, "long")
    assert months == [date(2025, 6, 1), date(2025, 7, 1), date(1969, 12, 1)]
    quarters = evaluate(spark, times.utc_quarter(col("x")), timestamps_ms, "long")
    assert quarters == ["2025-Q2", "2025-Q3", "1969-Q4"]


def test_timestamps_are_formatted_in_utc():
    timestamp = datetime(2025, 7, 1, 1, 2, 3, tzinfo=timezone(timedelta(hours=2)))
    assert times.format_iso_timestamp(timestamp) == "2025-06-30T23:02:03"
    assert times.format_file_timestamp(timestamp) == "20250630_230203"


@pytest.mark.parametrize(
    "text",
    [
        "a: {b: x y}",
        "# note\r\na:\r\n  b: 'x\r\n    y'\r\n",
        "a:\n  b: >-\n    x\n    y\n",
        "a: {<<: {b: x y}}",
        "a: {<<: &base {b: x y}}",
        '\ufeff{"a": {"b": "x\\u0020y"}}',
        "a: {b: x y}\n# " + "long " * 2000,
    ],
)
def test_equivalent_yaml_styles_parse_identically(text):
    assert load_mapping(text.encode()) == {"a": {"b": "x y"}}


@settings(max_examples=300, deadline=None, database=None)
@given(DOCUMENTS, st.booleans())
def test_yaml_parsing_matches_safe_loader(document, flow_style):
    content = yaml.safe_dump(
        {"document": document}, default_flow_style=flow_style
    ).encode()
    assert load_mapping(content) == mapping_in(content)


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"# note",
        b"\xff",
        b"a: [",
        b"- a",
        b"a: !custom 1",
        b"a: 2024-13-45",
        b"[a]: 1",
    ],
)
def test_unreadable_yaml_returns_none(content):
    assert load_mapping(content) is None


def test_yaml_parsing_does_not_execute_code(tmp_path):
    marker_dir = tmp_path / "ran"
    assert (
        load_mapping(f"a: !!python/object/apply:os.mkdir ['{marker_dir}']".encode())
        is None
    )
    assert not marker_dir.exists()


@pytest.mark.parametrize(
    "text",
    [
        "x: &x {a: 1, b: 1}\ny: &y {<<: *x, b: 2, c: 2}\nz: {d: 3, <<: [*x, *y]}",
        "x: &x {a: 1}\ny: &y {a: 2}\nz: {<<: *x, <<: *y, '<<': 3, =: 4}",
        "a: {<<: 1}",
        "a: <<",
        "a: *nowhere",
        "a: &twice 1\nb: &twice 2",
        "a: 1\n---\nb: 2",
        "a: !custom [1]",
        "a: !!int x",
    ],
)
def test_merge_keys_and_invalid_yaml_match_safe_loader(text):
    assert load_mapping(text.encode()) == mapping_in(text.encode())


def make_nested_alias_yaml(level_template: str) -> str:
    lines = [
        f"n{n}: &n{n} " + level_template.format(aliases=f"*n{n - 1} ," * 9)
        for n in range(1, 30)
    ]
    return "\n".join(["n0: &n0 {x: 1}", *lines, ""])


@pytest.mark.parametrize(
    "other",
    [
        make_nested_alias_yaml("[{aliases}]"),
        make_nested_alias_yaml("{{<<: [{aliases}]}}"),
        "loop: &loop [*loop]\n",
        "deep: " + "[" * 10_000 + "]" * 10_000 + "\n",
        "deep:\n" + "- " * 200_000 + "x\n",
    ],
    ids=["aliases", "merges", "loop", "brackets", "blocks"],
)
def test_manifest_extraction_ignores_unrelated_keys_and_comments(other):
    manifest = "flavors: {python_function: {loader_module: m}}\n"
    expected = extract_yaml_fields(manifest.encode(), manifest_fields)
    assert expected["loader_module"] == "m"
    for comment in ("", "# " + "long " * 5000):
        assert (
            extract_yaml_fields((other + manifest + comment).encode(), manifest_fields)
            == expected
        )


def test_excessive_alias_expansion_is_flagged_without_affecting_other_fields():
    yaml_bomb = make_nested_alias_yaml("[{aliases}]")
    text = (
        yaml_bomb
        + "signature: {inputs: *n29, outputs: &loop [*loop]}\nflavors: {a: {}}"
    )
    fields = extract_yaml_fields(text.encode(), manifest_fields)
    assert (fields["readable"], fields["problem"]) == (
        True,
        "field_expands_without_end",
    )
    assert (fields["signature_inputs"], fields["signature_outputs"]) == (None, None)
    assert fields["flavors"] == ["a"]
    text = (
        yaml_bomb + "input_tables: [{t: 1}]\ninput_columns: [{c: {lookup_key: *n29}}]"
    )
    fields = extract_yaml_fields(text.encode(), feature_spec_fields)
    assert (fields["tables"], fields["input_columns"]) == (["t"], None)


def test_excessive_bracket_nesting_is_rejected_with_reason():
    fields = extract_yaml_fields(b"a: " + b"[" * 10**6 + b"]" * 10**6, manifest_fields)
    assert fields == {"readable": False, "problem": "brackets_without_end"}
