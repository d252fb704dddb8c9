"""Example-based and property-based tests for column expressions. All ids are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopweave.functions.csv_fields import infer_field_type, split_fields
from shopweave.functions.ids import is_uuid, repair_message_id, extract_user_id
from shopweave.functions.json_values import as_integer, parse_object
from shopweave.functions.text import english_stem, stem_english_terms, tokenize
from tests.support import create_df

MISHYPHENATED_UUID = "0123456789abcdef012-3456789abcdef"
CANONICAL_UUID = "01234567-89ab-cdef-0123-456789abcdef"


def assert_maps(spark, expression, expected: dict, value_type: str = "string") -> None:
    df = create_df(spark, f"value {value_type}", [(value,) for value in expected])
    assert dict(df.select("value", expression).collect()) == expected


def test_repair_message_id_only_changes_hyphenation(spark):
    expected = {
        MISHYPHENATED_UUID: CANONICAL_UUID,
        CANONICAL_UUID: CANONICAL_UUID,
        MISHYPHENATED_UUID.upper(): CANONICAL_UUID.upper(),
        f"retry:{MISHYPHENATED_UUID} {MISHYPHENATED_UUID}": f"retry:{CANONICAL_UUID} {CANONICAL_UUID}",
        f"x{MISHYPHENATED_UUID}y": f"x{CANONICAL_UUID}y",
        MISHYPHENATED_UUID[:-1]: MISHYPHENATED_UUID[:-1],
        f"é{MISHYPHENATED_UUID[1:]}": f"é{MISHYPHENATED_UUID[1:]}",
    }
    assert_maps(spark, repair_message_id("value"), expected)


def test_is_uuid_requires_full_match(spark):
    expected = {
        CANONICAL_UUID: True,
        CANONICAL_UUID.upper(): True,
        f"{CANONICAL_UUID}\n": False,
        MISHYPHENATED_UUID: False,
        None: None,
    }
    assert_maps(spark, is_uuid("value"), expected)


def test_extract_user_id_handles_long_and_short_client_ids(spark):
    expected = {
        1_000_000_005_000_000_012: 500_000_001,
        123_456_789_07: 7,
        123_456_789: None,
        -123_456_789: 9,
    }
    assert_maps(spark, extract_user_id("value"), expected, "bigint")


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.text(',"\\ a\né'), min_size=1), min_size=20), st.booleans())
def test_split_fields_round_trips_csv_writer_output(spark, records, quote_all):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert_maps(
        spark,
        split_fields(F.col("value")),
        {to_csv_line(fields): fields for fields in records},
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    assert_maps(
        spark,
        split_fields(F.col("value")),
        {'"' + 'a"",' * 50_000 + '",b': ['a",' * 50_000, "b"]},
    )


def test_field_type_inference(spark):
    expected = {
        "": "empty",
        "-9223372036854775808": "integer",
        "9223372036854775808": "decimal",
        "12.0": "decimal",
        " 12": "text",
        "T": "boolean",
        "2024-02-29": "date",
        "2023-02-29": "text",
        "2024-03-10 02:30:00.5 UTC": "timestamp",
        "2024-03-10 02:30:60": "text",
    }
    assert_maps(spark, infer_field_type(F.col("value")), expected)


def test_parse_object_requires_single_complete_json_object(spark):
    expected = dict.fromkeys(["{}", ' {"a": [1]}\n'], True) | dict.fromkeys(
        [
            "",
            "null",
            "[{}]",
            '"{}"',
            "{",
            "{} {}",
            "{},{}",
            "{},1]",
            "{}]",
            "{'a': 1}",
            '{"a": NaN}',
        ],
        False,
    )
    assert_maps(spark, parse_object(F.col("value")).isNotNull(), expected)


def test_as_integer_requires_unquoted_int64_literal(spark):
    literals = {"9223372036854775807": 2**63 - 1, "-0": 0} | dict.fromkeys(
        ["9223372036854775808", "1.0", "1e2", '"1"', "true", "null"]
    )
    expected = {f'{{"a": {literal}}}': value for literal, value in literals.items()}
    assert_maps(spark, as_integer(parse_object(F.col("value"))["a"]), expected)


def test_tokenize_returns_lowercase_alphanumeric_tokens(spark):
    expected = {
        "HOME.DÉCOR_vase 3D": ["home", "décor", "vase", "3d"],
        "文具.ノート": ["文具", "ノート"],
        "?!": [],
        None: None,
    }
    assert_maps(spark, tokenize("value"), expected)


def test_stem_english_terms_removes_stop_words(spark):
    assert_maps(
        spark,
        stem_english_terms("value"),
        {"Walking with the dogs in cafés": ["walk", "dog", "cafés"]},
    )


def test_english_stem_matches_porter_paper_examples(spark):
    examples = """
        caresses:caress ponies:poni caress:caress cats:cat feed:feed agreed:agre plastered:plaster
        bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size
        hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file
        happy:happi sky:sky relational:relat conditional:condit rational:ration digitizer:digit
        operator:oper hopefulness:hope sensibility:sensibl triplicate:triplic formative:form
        electrical:electr goodness:good revival:reviv allowance:allow replacement:replac
        adoption:adopt opinion:opinion probate:probat rate:rate cease:ceas controlling:control
        roll:roll generalizations:gener oscillators:oscil toys:toi as:as a4s:a4s
    """
    assert_maps(
        spark,
        english_stem(F.col("value")),
        dict(pair.split(":") for pair in examples.split()),
    )


def test_english_stem_handles_words_of_any_length(spark):
    prefixes = ["a" * 38, "a" * 92, "ab" * 50_000, "b" * 100_000]
    stems = {f"{prefix}lighting": f"{prefix}light" for prefix in prefixes}
    assert_maps(spark, english_stem(F.col("value")), stems)
