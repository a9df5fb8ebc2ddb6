"""Compare JSON parsing with Python's json module on input that Spark's built-in parsers mishandle.

All records are synthetic, and many are deliberately malformed.
"""

import json
import random
import re
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from streamlayers.functions.json_text import may_contain_any, mask_json_values
from streamlayers.operators.app_log import (
    parse_records,
    select_split_inputs,
    split_messages,
    filter_valid_records,
)
from streamlayers.operators.changes import (
    filter_valid_changes,
    data_json,
    parse_changes,
)
from streamlayers.operators.visitors import update_flag_in_value

INTEGERS = ["1", "0", "-0", "-7", "1709251200000", "17092512000000", "9" * 45]
FRACTIONS = [
    "1.0",
    "1.50",
    "1e3",
    "1E-7",
    "1e999",
    "0.1234567890123456789",
    "1709251200000.0",
]
STRINGS = ['"1"', '"0"', '" 1"', '""', '"007"', '"١٢"', '"é😀"', '"1.5}"', '"[]"']
ESCAPED = [
    r'"12\n"',
    r'"\u0031"',
    r'"{\"a\":1.0}"',
    r'"a\\"',
    r'"\"page_id\""',
    r'"x\/y"',
]
NESTED = [
    "{}",
    "[]",
    "[null]",
    "[1.0, {}]",
    '{"a": 2.0}',
    '{"a": null}',
    '{"page_id": 1e2}',
]
ANY_VALUE = [
    *INTEGERS,
    *FRACTIONS,
    *STRINGS,
    *ESCAPED,
    *NESTED,
    "true",
    "false",
    "null",
]
CORRUPTION_TOKENS = [
    *"{}[]\",:\\'.-0e \n\t\x00\N{BOM}",
    "NaN",
    "/**/",
    "]}",
    "},{",
    ",null]}",
    r"\u12",
]

RECORD = {
    "common": {"mid": '"m"', "is_new": '"1"', "uid": "5", "extra": "2.50"},
    "ts": "1709251200000",
    "start": {"entry": '"icon"'},
    "page": {"page_id": '"home"', "during_ms": "12"},
    "displays": [{"item": '"1"', "page_id": '"own"'}, {"item": "2", "is_new": "1"}],
}
CHANGE = {
    "table": '"sku_info"',
    "type": '"insert"',
    "ts": "1709251200",
    "data": {"id": "1", "weight": "2.0", "name": '"pen"'},
}


@dataclass(frozen=True)
class Number:
    written: str


def reject(constant: str):
    raise ValueError(constant)


def load(text: str | None):
    try:
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=reject
        )
    except (TypeError, ValueError):
        return None


def get_nested_field(document, *path):
    for name in path:
        document = document.get(name) if isinstance(document, dict) else None
    return document


def matches_json_value(text: str | None, value) -> bool:
    return (
        text == value
        if value is None or isinstance(value, str)
        else load(text) == value
    )


def as_integer(value) -> int | None:
    text = value.written if isinstance(value, Number) else value
    return (
        int(text)
        if isinstance(text, str) and re.fullmatch("[0-9]{1,13}", text)
        else None
    )


def randomly_escape_name(rng: random.Random, name: str) -> str:
    return name.replace("s", rf"\u{ord('s'):04x}") if rng.random() < 0.1 else name


def render_fuzzed_json(rng: random.Random, template) -> str:
    """Render the template as JSON, randomly dropping, duplicating, escaping or retyping fields."""
    if rng.random() < 0.12:
        return rng.choice(ANY_VALUE)
    space = rng.choice(["", "", "", " ", "\n"])
    if isinstance(template, list):
        return f"[{','.join(render_fuzzed_json(rng, element) for element in template)}{space}]"
    if isinstance(template, dict):
        fields = [
            f'"{randomly_escape_name(rng, name)}"{space}:{space}{render_fuzzed_json(rng, value)}'
            for name, value in template.items()
            for _ in range(
                rng.choices([0, 1, 2], [30 if name == "start" else 1, 12, 1])[0]
            )
        ]
        return f"{space}{{{','.join(fields)}{space}}}{space}"
    return template


def generate_fuzzed_messages(spark, template: dict):
    rng = random.Random(5)
    texts = [None, ""]
    for _ in range(6000):
        text = render_fuzzed_json(rng, template)
        if rng.random() < 0.35:
            pos = rng.choice(
                [0, len(text), *(rng.randrange(len(text)) for _ in range(4))]
            )
            text = (
                text[:pos]
                + rng.choice(["", *CORRUPTION_TOKENS])
                + text[pos + rng.choice([0, 0, 1, 99]) :]
            )
        texts.append(text)
    return spark.createDataFrame(pa.table({"seq": range(len(texts)), "value": texts}))


def expected_error(document) -> str | None:
    if not isinstance(document, dict):
        return "not_json"
    ts, start, displays = (document.get(name) for name in ("ts", "start", "displays"))
    claims_new_visitor = get_nested_field(document, "common", "is_new") in (
        "1",
        Number("1"),
    )
    if get_nested_field(document, "common", "mid") is None:
        return "no_device"
    if as_integer(ts) is None and (ts is not None or claims_new_visitor):
        return "bad_ts"
    if start is not None and not isinstance(start, dict):
        return "bad_start"
    if start or displays is None or displays == []:
        return None
    parts = [*displays, document.get("page")] if isinstance(displays, list) else [None]
    return None if all(isinstance(part, dict) for part in parts) else "bad_displays"


@pytest.mark.parametrize("items", [False, True])
def test_parse_records_matches_stdlib_json(spark, items):
    rows = parse_records(generate_fuzzed_messages(spark, RECORD), items=items).collect()

    assert len({row.fault for row in rows}) == 6
    for row in rows:
        document = load(row.value)
        assert row.fault == expected_error(document), row.value
        assert matches_json_value(
            row.mid, get_nested_field(document, "common", "mid")
        ), row.value
        assert matches_json_value(
            row.claimed, get_nested_field(document, "common", "is_new")
        ), row.value
        assert matches_json_value(
            row.entry, get_nested_field(document, "start", "entry")
        ), row.value
        assert matches_json_value(
            row.page_id, get_nested_field(document, "page", "page_id")
        ), row.value
        assert row.ts == as_integer(get_nested_field(document, "ts")), row.value
        assert row.during_ms == as_integer(
            get_nested_field(document, "page", "during_ms")
        ), row.value
        assert row.may_claim or row.claimed != "1", row.value


def test_parse_changes_matches_stdlib_json(spark):
    rows = parse_changes(generate_fuzzed_messages(spark, CHANGE)).collect()

    assert len({row.fault for row in rows}) == 5
    for row in rows:
        table, data = (
            get_nested_field(load(row.value), name) for name in ("table", "data")
        )
        fields = data if isinstance(data, dict) else {}
        is_valid = table is not None and any(
            value is not None for value in fields.values()
        )
        assert (row.fault is None) == is_valid, row.value
        assert matches_json_value(row.source_table, table), row.value
        assert matches_json_value(row.row_id, fields.get("id")), row.value
        assert all(
            matches_json_value(row.data[name], value) for name, value in fields.items()
        ), row.value


def test_split_messages_preserves_unmodified_fields(spark):
    messages = generate_fuzzed_messages(spark, RECORD)
    records = filter_valid_records(
        select_split_inputs(parse_records(messages, items=True), "seq")
    )
    repaired = records.withColumn("is_new", expr("IF(claimed = '1', '0', claimed)"))
    raw_by_seq = {row.seq: row.value for row in messages.collect()}

    for row in split_messages(update_flag_in_value(repaired), "seq").collect():
        expected = load(raw_by_seq[row.seq])
        if row.pos >= 0:
            expected = {**expected["displays"][row.pos], "page_id": row.page_id}
            assert matches_json_value(row.item, expected.get("item")), raw_by_seq[
                row.seq
            ]
            if row.page_id is None:
                del expected["page_id"]
        elif expected["common"].get("is_new") in ("1", Number("1")):
            expected["common"]["is_new"] = "0"
        assert load(row.value) == expected, raw_by_seq[row.seq]


def test_flag_update_preserves_json_formatting(spark):
    raw_json = '{"ts": 5, "common": {"mid": "m",\n "is_new" : 1 , "level": 1.50}}'
    records = spark.createDataFrame(
        [(raw_json, "1", "0")], ["value", "claimed", "is_new"]
    )

    assert update_flag_in_value(records).first().value == raw_json.replace(
        ": 1 ,", ': "0" ,'
    )


def test_payloads_preserve_field_types_and_number_literals(spark):
    all_fields = data_json()
    selected_fields = data_json(lit(["id", "weight"]))
    changes = filter_valid_changes(
        parse_changes(generate_fuzzed_messages(spark, CHANGE))
    )

    for value, full_row, payload in changes.select(
        "value", all_fields, selected_fields
    ).collect():
        data = load(value)["data"]
        assert load(full_row) == data
        assert load(payload) == {
            name: data[name] for name in ("id", "weight") if name in data
        }


def test_masking_preserves_only_field_names_and_types(spark):
    def mask_values(node):
        if isinstance(node, dict):
            return {name: mask_values(child) for name, child in node.items()}
        if isinstance(node, list):
            return [mask_values(child) for child in node]
        return {str: "0", Number: Number("0")}.get(type(node), node)

    for value, masked in (
        generate_fuzzed_messages(spark, RECORD)
        .select("value", mask_json_values("value"))
        .collect()
    ):
        if isinstance(load(value), dict):
            assert load(masked) == mask_values(load(value)), value
        else:
            assert not isinstance(load(masked), dict), value


def test_raw_text_prefilter_matches_escaped_field_names(spark):
    skipped = (
        generate_fuzzed_messages(spark, RECORD)
        .filter(~may_contain_any("displays"))
        .collect()
    )

    assert skipped
    assert all(get_nested_field(load(row.value), "displays") is None for row in skipped)


def test_parsing_requires_no_session_config(spark):
    value = '{"common": 5, "common": {"mid": "last"}}'
    messages = spark.newSession().sql("SELECT ? AS value", [value])

    assert parse_records(messages).first().mid == "last"


def test_large_values_are_not_truncated(spark):
    keyword = 'x"1.5\\' * 200_000
    displays = [{"item": number + 0.5} for number in range(20_000)]
    value = json.dumps(
        {"page": {"keyword": keyword}, "displays": displays, "common": {"mid": ""}}
    )

    row = parse_records(
        spark.createDataFrame(pa.table({"value": [value]})), items=True
    ).first()

    assert (row.fault, row.mid, row.n_displays) == (None, "", 20_000)
    assert row.keyword == keyword
    assert row.displays[-1].item == "19999.5"
