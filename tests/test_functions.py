"""Tests for the SQL expression builders on synthetic values, including malformed input."""

import unicodedata
from datetime import date
from itertools import product

import numpy as np
import pytest

from lapwright.functions import numeric, parsing
from lapwright.functions.names import normalised_name
from lapwright.operators.frames import create_literal_df
from lapwright.sources.documents import parse_bodies

INVALID_INPUT_CASES = dict.fromkeys([None, "", " ", "n/a", "--", "?"])


def evaluate(spark, build_expr, values, data_type="STRING"):
    df = create_literal_df(spark, enumerate(values), f"place INT, value {data_type}")
    return [
        result
        for _, result in sorted(df.selectExpr("place", build_expr("value")).collect())
    ]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            parsing.integer,
            {
                " 12 ": 12,
                "12.0": 12,
                "007": 7,
                "12.5": None,
                "1e3": None,
                "+1": None,
                "9" * 11: None,
            },
        ),
        (
            parsing.whole_number,
            {"12.0": 12, "-3.0": -3, "1.2E7": 12_000_000, "12.5": None, "1.0E12": None},
        ),
        (
            parsing.decimal,
            {
                " -29.6 ": -29.6,
                "4": 4.0,
                "1.0E-5": 1e-5,
                "NaN": None,
                "Infinity": None,
                "1d": None,
            },
        ),
        (
            parsing.date,
            {
                " 2020-02-29": date(2020, 2, 29),
                "2021-02-29": None,
                "2020-2-9": None,
                "2020": None,
            },
        ),
        (
            parsing.clock_millis,
            {"17:00:01Z": 61_201_000, " 00:00:00 ": 0, "24:00:00": None, "17:00": None},
        ),
        (
            parsing.span_millis,
            {
                "1:30.516": 90_516,
                " 59.9": 59_900,
                "1:02:03.4": 3_723_400,
                "+1.000": None,
            },
        ),
        (
            parsing.boolean,
            {
                " Sim": True,
                "1": True,
                "YES": True,
                "NÃO": False,
                "nao": False,
                "0": False,
                "2": None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsing(spark, parse, cases):
    cases = cases | INVALID_INPUT_CASES
    assert dict(zip(cases, evaluate(spark, parse, cases))) == cases


def test_parses_duration_and_whole_number_boundary_values(spark):
    durations = {
        "0.001": 1,
        "999999999.999": 999_999_999_999,
        "090:09.5": 5_409_500,
        "1:60.0": None,
        ":01.0": None,
    }
    durations["999999999:59:59.999"] = 3_599_999_999_999_999
    numbers = {
        "2147483647.0": 2**31 - 1,
        "2147483648": None,
        "-0.0": 0,
        "-0.5": None,
        "1.0E999": None,
    }
    assert evaluate(spark, parsing.span_millis, durations) == list(durations.values())
    assert evaluate(spark, parsing.whole_number, numbers) == list(numbers.values())


def test_lap_time_parsing_ignores_surrounding_spaces(spark):
    parts = product((0, 1, 61, 999_999_999), (0, 8, 59), (0, 9, 290, 999))
    durations = {
        f"{m}:{s:02d}.{millis:03d}": (m * 60 + s) * 1000 + millis
        for m, s, millis in parts
    }
    durations |= dict.fromkeys(
        ["1:60.000", "1:5.000", "-1:05.000", "1:05.0000", "1234567890:05.000"]
    )
    durations |= {f" {duration} ": millis for duration, millis in durations.items()}
    assert evaluate(spark, parsing.span_millis, durations) == list(durations.values())


def test_whole_number_is_parsed_once_in_generated_code(spark, capsys):
    spark.range(1).selectExpr(parsing.whole_number("string(id)")).explain("codegen")
    assert capsys.readouterr().out.count("Double.valueOf(") == 1


def test_normalised_names_match_unicode_decomposition(spark):
    alphabets = [
        "".join(map(chr, range(start, start + 256)))
        for start in (0xA0, 0x1E00, 0x2100, 0xFB00, 0x1D400)
    ]
    names = [
        "São  Paulo ",
        "São\tPAULO",
        "ﬁnal Ｌap",
        "Łódź ß",
        "東京",
        "",
        *alphabets,
    ]
    ascii_names = [
        unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
        for name in names
    ]
    expected = [" ".join(name.lower().split()) for name in ascii_names]
    assert evaluate(spark, normalised_name, [*names, None]) == [*expected, ""]


def test_string_literals_round_trip_through_sql(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "new\nline",
        "\\u0041",
        "a_%b",
        "😀",
        '"',
    ]
    assert evaluate(spark, str, texts) == texts


@pytest.mark.parametrize("bits", [4, 10, 21])
def test_rounding_to_significant_bits_preserves_order(spark, bits):
    powers = 2.0 ** np.arange(-20, 20)
    samples = np.random.default_rng(1).lognormal(0, 5, 200)
    magnitudes = np.concatenate(
        [powers, np.nextafter(powers, 0), samples, [0, 5e-324, 1e300, 1.7e308]]
    )
    values = sorted(np.concatenate([magnitudes, -magnitudes]).tolist())
    buckets = evaluate(
        spark, lambda value: numeric.significant_bits(value, bits), values, "DOUBLE"
    )
    assert buckets == sorted(buckets)
    assert buckets[2:-2] == pytest.approx(values[2:-2], rel=2.0**-bits)


def test_parses_only_well_formed_json_objects(spark):
    valid_bodies = {'{"a": 1}': "1", ' {\n"b": "no list", "a": "x"}\n': "x", "{}": None}
    invalid_bodies = [
        '{"a": "1", "b": [{"c"',
        '{"a": 1} tail',
        '{"a": 1}{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        "null",
        "",
        None,
    ]
    bodies_df = create_literal_df(
        spark, zip([*valid_bodies, *invalid_bodies]), "body STRING"
    )
    parsed = parse_bodies(bodies_df, "a STRING, b ARRAY<STRUCT<c: STRING>>").collect()
    assert {
        row.body: row.doc.a for row in parsed if row.doc is not None
    } == valid_bodies
