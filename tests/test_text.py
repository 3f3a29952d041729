import re
import sys
import unicodedata
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from cohortmail.dates import TODAY
from cohortmail.functions import text
from cohortmail.sources.local import create_local_df
from tests.support import to_quoted_csv
from tests.tangled import NAMES


def apply(spark, column_fn, values):
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def generate_random_texts(tokens, max_tokens, n_texts=2000):
    rng = Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(n_texts)
    ]


def test_title_case_capitalizes_alphanumeric_sequences(spark):
    names = [name for name in NAMES if name is not None] + generate_random_texts(
        "aBñÉß9²_-' \nⒶⓐ嵐🌻𐐨", 7
    )

    def capitalize_words(name):
        return regex.sub(
            r"[\p{L}\p{N}]+",
            lambda match: match[0][0].upper() + match[0][1:].lower(),
            name,
        )

    assert apply(spark, text.title_case, names) == [
        capitalize_words(name) for name in names
    ]


def test_greeting(spark):
    names = [None, "", "  ", "ana-MARÍA o'higgins", "ab " * 50_000]
    expected = [None, "", "  ; ", "Ana-María O'Higgins; ", "Ab " * 50_000 + "; "]
    assert apply(spark, text.greeting, names) == expected


def test_case_conversion_ignores_default_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert apply(spark, text.title_case, ["iÑIGO"]) == ["Iñigo"]
        assert apply(spark, text.normalize_email, ["IÑIGO@X"]) == ["iñigo@x"]
    finally:
        locale.setDefault(original_locale)


def test_whitespace_includes_all_separators_and_no_visible_characters():
    characters = map(chr, range(sys.maxunicode + 1))
    separators = {c for c in characters if unicodedata.category(c).startswith("Z")}
    assert set(text.WHITE_SPACE) == separators | set(
        map(chr, (9, 10, 11, 12, 13, 0xFEFF))
    )


def test_normalize_email_trims_only_spaces_and_export_address_trims_all_whitespace(
    spark,
):
    emails = [
        " A@B ",
        "\tA@B",
        f"{text.WHITE_SPACE}A @B{text.WHITE_SPACE}",
        "\x85a@b",
        None,
    ]
    assert apply(spark, text.normalize_email, emails)[:2] == ["a@b", "\ta@b"]
    assert apply(spark, text.export_address, emails) == [
        "a@b",
        "a@b",
        "a @b",
        "\x85a@b",
        "",
    ]


def test_address_splits_on_last_at_sign(spark):
    assert apply(spark, text.mailbox_of, ["a@b@c", "@", "a@"]) == ["a@b", "", "a"]
    assert apply(spark, text.domain_of, ["a@b@c", "@", "a@"]) == ["c", "", ""]


@pytest.mark.parametrize("wanted", ["a_b", "_a", "a.b", "a __", "("])
def test_contains_with_wildcards_matches_sql_like(spark, wanted):
    values = [None, *generate_random_texts("ab_.( \n🌻", 6)]
    actual = apply(
        spark, lambda value: text.contains_with_wildcards(value, wanted), values
    )
    assert actual == apply(spark, lambda value: value.like(f"%{wanted}%"), values)


def test_send_token(spark):
    names = ["1 de 7 segmentoA", "5 de 7 segmentoB (condición especial)"]
    assert apply(spark, lambda name: text.send_token(F.lit(TODAY), name), names) == [
        "e837cb809d9b1062b0490c901efb8423",
        "776ffe9be2187a22d76ba1548931b90c",
    ]


def test_csv_records_round_trip(spark):
    values = [*generate_random_texts('a",\\\n\r\0 ', 6), '"x' * 100_000]
    records = apply(
        spark, lambda value: text.format_csv_record([value, F.lit(""), value]), values
    )
    assert records == [to_quoted_csv(value, "", value) for value in values]
    parsed = apply(spark, lambda record: text.parse_csv_record(record, 3), records)
    assert parsed == [[value, "", value] for value in values]


def test_parse_csv_record_accepts_only_well_formed_quoted_records(spark):
    # Generate random sequences of CSV punctuation so that most records are malformed.
    records = generate_random_texts(['"', '"', '","', ",", "a", "\n"], 7, n_texts=5000)
    parsed = apply(spark, lambda record: text.parse_csv_record(record, 2), records)
    is_well_formed = re.compile(r'"([^"]|"")*","([^"]|"")*"').fullmatch
    assert [fields is not None for fields in parsed] == [
        bool(is_well_formed(r)) for r in records
    ]
    assert all(
        to_quoted_csv(*fields) == r
        for fields, r in zip(parsed, records, strict=True)
        if fields
    )
