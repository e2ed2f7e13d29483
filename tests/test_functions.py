"""Tests comparing scalar functions with Python's arithmetic, datetime and JSON handling."""

import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from plumbline.functions.json_text import (
    parse_all_fields,
    parse_typed_fields,
    truncate_string_fields,
)
from plumbline.functions.numbers import (
    format_fixed,
    is_sampled,
    to_percent,
    format_percent,
    round_half_up,
    share,
)
from plumbline.functions.sql import literal, quote
from plumbline.functions.text import fill_template, strip
from plumbline.functions.times import (
    truncate_to_hour,
    format_utc_minute,
    in_utc_date_range,
    parse_timestamp,
    format_utc_second,
    utc_date,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    collect_by_key,
    create_df,
    rows,
)


def evaluate(spark, expression, data_type, values):
    df = create_df(spark, f"place int, x {data_type}", enumerate(values))
    return list(collect_by_key(df, "place", expression).values())


def strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def generate_fuzzed_json():
    """Return synthetic JSON strings: edge cases, valid objects and randomly mutated objects."""
    rng = random.Random(7)
    values = [
        "text",
        "12",
        "true",
        "[x",
        'q"\\\n🧾',
        "",
        1.5,
        -3,
        1e30,
        True,
        None,
        [1],
        {"k": "v"},
    ]
    documents = [
        *(
            "",
            "{}",
            "null",
            "[]",
            "17",
            '"x"',
            "{'s':'x'}",
            '{"s":"x",}',
            '{"n":NaN}',
            '{"n":01}',
        ),
        *(
            '{"s":"x"} y',
            '{"s":"x"}{"s":"y"}',
            '{"s":"x"},{"s":"y"}',
            '{"s":"x"}]}',
            '{"s":"x\n}',
        ),
        *(
            '{"s":"x"}],"more":[1',
            '1],"items":[{},{"s":"x"}',
            '{"s":"first","s":"last"}',
        ),
        *('{"n":"NaN"}', '{"n":"1.5"}', '{"b":"true"}', '{"S":"x"}', '{"\\u0073":7}'),
        *('{"_seal":1,"damage":"x"}', '{"s":"0123456789abcdef","n":1234567890.12345}'),
    ]
    documents += [
        f'{{"s":"0123456789", "{"x" * 60_000}":1}}',
        f'{{"{"x" * 60_000}\n":1}}',
    ]
    documents += [
        f'{{"s":"text","x":{value}}}' for value in ("1" * 1200, "1" * 1200 + ".")
    ]
    duplicate_key_fragments = {
        "@object": '{"k": 1, "k": [2, "}"]}',
        "@list": '[{"k":{},"k":",:"}]',
    }
    values += duplicate_key_fragments
    for _ in range(2500):
        text = json.dumps({name: rng.choice(values) for name in rng.sample("snbx", 3)})
        for placeholder, fragment in duplicate_key_fragments.items():
            text = text.replace(f'"{placeholder}"', fragment)
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(['"', *"{}[],: \\\t0e", ""])
                + text[index + 1 :]
            )
        documents.append(text)
    return [
        text for text in documents if "\\ud" not in text.replace("\\ud83e\\uddfe", "")
    ]


def test_literals_round_trip(spark):
    values = [
        "it's \\ ${env:HOME} \n 🧾",
        7,
        2**40,
        0.1,
        -1e-9,
        INF,
        NAN,
        True,
        None,
        ["a", "b"],
    ]
    values += [
        date(2024, 1, 2),
        datetime(2024, 1, 2, 3, 4, 5, 6),
        at("2024-01-02T03:04:05"),
    ]
    df = spark.range(1).selectExpr(
        *(f"{literal(v)} AS c{n}" for n, v in enumerate(values))
    )
    assert_same_rows(rows(df), [tuple(values)])
    with pytest.raises(TypeError):
        literal(object())


def test_any_column_name_can_be_quoted(spark):
    name = "a.b `c`; --"
    assert rows(spark.range(1).toDF(name), quote(name)) == [(0,)]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    rng = random.Random(1)
    values = [1.005, -1.005, 0.1 + 0.025, 1.0049999999996, 1.004999998, 123456789.125]
    values += [rng.randrange(-(10**7), 10**7) / 1000 for _ in range(500)]
    pre_rounded = [Decimal(v).quantize(Decimal("1e-9"), ROUND_HALF_UP) for v in values]
    expected = [value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in pre_rounded]
    assert evaluate(spark, round_half_up("x", 2), "double", values) == list(
        map(float, expected)
    )
    assert evaluate(spark, format_fixed("x", 2), "double", values) == list(
        map(str, expected)
    )


def test_rounding_preserves_null_non_finite_and_very_large_values(spark):
    values = [None, NAN, INF, 1e300]
    assert_same_rows(
        [tuple(evaluate(spark, round_half_up("x", 2), "double", values))],
        [tuple(values)],
    )


def test_percentages(spark):
    rates = [0.01005, 0.152, 1.0, 0.0, None]
    assert evaluate(spark, to_percent("x"), "double", rates) == [
        1.01,
        15.2,
        100.0,
        0.0,
        None,
    ]
    expected = ["1.01%", "15.20%", "100.00%", "0.00%", None]
    assert evaluate(spark, format_percent("x"), "double", rates) == expected


def test_share_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, share("NULL", "x"), "bigint", [4, 0, None]) == [
        0.0,
        None,
        None,
    ]


def test_sampling_is_unbiased_and_independent_of_partitioning(spark):
    samples = [
        rows(spark.range(0, 20000, 1, n).filter(is_sampled("id", 0.15, "a")))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) - 3000) < 250
    assert spark.range(100).filter(is_sampled("id", 1, "a")).count() == 100


def test_strip_and_fill_template(spark):
    assert evaluate(spark, strip("x"), "string", ["\u3000\n a b\xa0\t", " "]) == [
        "a b",
        "",
    ]
    assert evaluate(
        spark, fill_template("{{{v}}}: 5%", v="x"), "string", ["{v}%s"]
    ) == ["{{v}%s}: 5%"]


def test_time_functions_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    df = create_df(spark, "x timestamp", [(at("2024-03-10T02:30:59.999999"),)])
    day = date(2024, 3, 10)
    expressions = (
        format_utc_minute("x"),
        format_utc_second("x"),
        in_utc_date_range("x", day, day),
    )
    assert rows(df, utc_date("x"), *expressions) == [
        (day, "2024-03-10 02:30", "2024-03-10 02:30:59", True)
    ]
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30)]
    assert evaluate(
        spark, truncate_to_hour("x"), "timestamp_ntz", dst_gap_timestamps
    ) == [datetime(2024, 3, 10, 2)]


def test_parses_only_valid_iso_timestamps(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    valid = {
        "2024-01-30T06:05:09": at("2024-01-30T06:05:09"),
        "2024-01-30T06:05:09.5Z": at("2024-01-30T06:05:09.5"),
        "2024-01-30T06:05:09.123456789+05:30": at("2024-01-30T00:35:09.123456"),
        "2024-01-30T23:00:00-08:00": at("2024-01-31T07:00"),
    }
    invalid = [
        "2024-02-30T06:05:09",
        "2024-01-30T24:00:00",
        "2024-01-30 06:05:09",
        "2024-01-30",
    ]
    invalid += [
        "2024-01-30T06:05",
        "2024-01-30T06:05:09\n",
        "2024-01-30T06:05:60",
        "now",
        "",
        None,
    ]
    parsed = evaluate(spark, parse_timestamp("x"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_typed_fields_matches_strict_parser(spark):
    def compute_expected(text):
        if (fields := strict_object(text)) is None:
            return None
        field_types = {"s": (str,), "n": (int, float), "b": (bool,)}
        return {
            n: fields[n] if type(fields.get(n)) in types else None
            for n, types in field_types.items()
        }

    documents = generate_fuzzed_json()
    parse_expr = parse_typed_fields("x", {"s": "string", "n": "double", "b": "boolean"})
    assert evaluate(spark, parse_expr, "string", documents) == list(
        map(compute_expected, documents)
    )


def test_parse_all_fields_matches_strict_parser(spark):
    documents = generate_fuzzed_json()
    field_names = evaluate(
        spark,
        f"array_sort(map_keys({parse_all_fields('x', 'string')}))",
        "string",
        documents,
    )
    objects = map(strict_object, documents)
    assert field_names == [
        None if fields is None else sorted(fields) for fields in objects
    ]


def test_truncate_string_fields_matches_strict_parser(spark):
    def compute_expected(text):
        fields = strict_object(text)
        return fields and {
            n: v[:3] if isinstance(v, str) else v for n, v in fields.items()
        }

    documents = generate_fuzzed_json()
    truncated = evaluate(spark, truncate_string_fields("x", 3), "string", documents)
    assert [text and json.loads(text) for text in truncated] == list(
        map(compute_expected, documents)
    )


def test_parses_deeply_nested_json_only_if_brackets_are_balanced(spark):
    nested_array = "[" * 20_000 + "]" * 20_000
    documents = [
        f'{{"s":"text","x":{value}}}' for value in (nested_array, nested_array[1:])
    ]
    assert evaluate(
        spark, parse_typed_fields("x", {"s": "string"}), "string", documents
    ) == [
        {"s": "text"},
        None,
    ]
    assert evaluate(
        spark, f"{parse_all_fields('x', 'string')}['x']", "string", documents
    ) == [nested_array, None]
    truncated = evaluate(spark, truncate_string_fields("x", 2), "string", documents)
    assert truncated == [f'{{"s":"te","x":{nested_array}}}', None]
