"""Example-based and property-based tests for column expressions."""

import re
from datetime import date
from functools import partial

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartfold.functions import (
    codes,
    contacts,
    csv_text,
    dates,
    identifiers,
    names,
    signatures,
    text,
)
from chartfold.sources.tables import create_local_table
from tests.support import settings

with_few_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
date_formats = st.sampled_from(dates.DATE_FORMATS)


def make_batch_strategy(elements):
    return st.lists(elements, min_size=100, max_size=100)


def evaluate(spark, function, values):
    df = create_local_table(spark, list(enumerate(values)), "place int, value string")
    return [
        result
        for _, result in sorted(df.select("place", function(F.col("value"))).collect())
    ]


EXAMPLES = {
    identifiers.patient_number: {
        "4100000001": 4100000001,
        "\t+007 \x7f": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "12.0",
                "1 2",
                "1e3",
                "12L",
                "\xa012",
                "١٢",
                "+",
                "",
                None,
            ]
        ),
    },
    dates.normalize_date: {
        **dict.fromkeys(
            ["1991-03-07", "07/03/1991", "07-03-1991", "1991/03/07"], "1991-03-07"
        ),
        "29/02/2000": "2000-02-29",
        "01/01/0001": "0001-01-01",
        "1582-10-10": "1582-10-10",
        **dict.fromkeys(["29/02/1900", "0000-01-01", "03/25/1985"]),
        **dict.fromkeys(["1991-3-7", " 1991-03-07", "1991-03-07\n", "", None]),
    },
    text.canonical_text: {
        " de\t la\n\x0bforêt ": "DE LA FORÊT",
        "weiß": "WEISS",
        "a\xa0b": "A\xa0B",
        " ": "",
        None: None,
    },
    text.fold: {"Cœur d'Été-2": "COEURDETE2", "Ÿ ñ": "Y", None: ""},
    text.street_key: {
        "7 bd. de l'Été": "7 BOULEVARD DE LETE",
        "1\xa0r - Rue": "1 RUE RUE",
        "--": "",
        None: None,
    },
    names.parse_name_list: {
        '["ana ","ANA","LOU-anne"]': ["Ana", "Lou-Anne"],
        "jean paul,Anne - claire": ["Jean paul", "Anne - claire"],
        '["éloi",,"\tzoé",]': ["Éloi", "\tzoé"],
        **dict.fromkeys(["[]", " ", '[""]'], []),
        None: None,
    },
    codes.sex_code: {
        " M ": "H",
        "1": "H",
        "Femme": "F",
        "2": "F",
        "f\t": None,
        "Masculin": None,
        None: None,
    },
    codes.opposition_code: {
        "oui ": "O",
        "OPPOSÉ": "O",
        "0": "N",
        "oppose": None,
        "non opposé": None,
        None: None,
    },
    codes.status_code: {
        "DÉPRÉCIÉ ": "DEPRECIE",
        "deprecie": "DEPRECIE",
        "inactif": "ACTIF",
        "déprecié": None,
    },
    codes.fhir_gender: {"H": "male", "F": "female", None: "unknown"},
    codes.address_use: {
        "ancienne": "old",
        "Ancienne": "home",
        "domicile": "home",
        None: "home",
    },
    contacts.phone_number: {
        "(00999) 12.34-56": "+999123456",
        "1234567": None,
        "1" * 16: None,
        "12345678 x": None,
    },
    contacts.email_address: {
        " A@B.test ": "a@b.test",
        "a@b@c": None,
        "a@": None,
        "a@b\n": None,
    },
    # These national IDs are synthetic.
    identifiers.is_valid_national_id: {
        "180020000000138": True,
        "180020000000139": False,
        "+80020000000138": False,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function, ansi):
    examples = EXAMPLES[function]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(examples, evaluate(spark, function, examples))) == examples


def test_normalize_date_with_custom_formats(spark):
    normalize = partial(dates.normalize_date, formats=["dd.MM.yyyy", "yyyyMMdd"])
    assert evaluate(spark, normalize, ["07.03.1991", "19910307", "07x03x1991"]) == [
        "1991-03-07",
        "1991-03-07",
        None,
    ]
    with pytest.raises(ValueError, match="once each"):
        dates.normalize_date(F.lit(""), ["MM/yyyy"])


def test_map_codes_with_custom_mapping(spark):
    def map_ward_code(value):
        return codes.map_codes(
            value, {"ER": ["urgences"]}, fragments={"ICU": "réa"}, default="OTHER"
        )

    assert evaluate(
        spark, map_ward_code, [" Urgences", "Réanimation B", "x", None]
    ) == ["ER", "ICU", "OTHER", "OTHER"]


@with_few_examples
@given(
    make_batch_strategy(
        st.tuples(
            st.integers(0, 9999), st.integers(0, 13), st.integers(27, 32), date_formats
        )
    )
)
def test_normalize_date_matches_python_datetime(spark, cases):
    def to_iso_date(year, month, day, _):
        try:
            return date(year, month, day).isoformat()
        except ValueError:
            return None

    date_strings = [
        fmt.replace("yyyy", f"{y:04d}")
        .replace("MM", f"{m:02d}")
        .replace("dd", f"{d:02d}")
        for y, m, d, fmt in cases
    ]
    assert evaluate(spark, dates.normalize_date, date_strings) == [
        to_iso_date(*case) for case in cases
    ]


@with_few_examples
@given(make_batch_strategy(st.text('aZéßœ-, \t\n\x0b\xa0\u0301[]"', max_size=12)))
def test_text_cleaning_matches_python_reference(spark, values):
    def parse_given_names(value):
        items = [
            item.strip(" ").lower() for item in re.sub(r'[\[\]"]', "", value).split(",")
        ]
        capitalized = [
            "-".join(part[:1].upper() + part[1:] for part in item.split("-"))
            for item in items
            if item
        ]
        return list(dict.fromkeys(capitalized))

    canonical = [
        re.sub(r"\s+", " ", value, flags=re.ASCII).strip(" ").upper()
        for value in values
    ]
    assert evaluate(spark, text.canonical_text, values) == canonical
    assert evaluate(spark, text.canonical_text, canonical) == canonical
    assert evaluate(spark, names.parse_name_list, values) == [
        parse_given_names(value) for value in values
    ]


@pytest.mark.parametrize("escape", ['"', "\\"])
@with_few_examples
@given(
    records=make_batch_strategy(
        st.lists(st.text('a", \n', max_size=5), min_size=1, max_size=4)
    )
)
def test_split_record_round_trips_csv_fields(spark, escape, records):
    def quote_field(value):
        return (
            '"' + value.replace('"', escape + '"') + '"'
            if set(value) & set('",\n')
            else value
        )

    lines = [",".join(map(quote_field, record)) for record in records]
    assert (
        evaluate(spark, lambda line: csv_text.split_record(line, escape), lines)
        == records
    )


def test_long_quoted_values_do_not_overflow_the_stack(spark):
    line = 'a,"' + 'x"",' * 100_000
    assert evaluate(
        spark, lambda value: csv_text.ends_inside_quotes(value, '"'), [line, line + '"']
    ) == [True, False]


def test_minhash_bands_depend_only_on_the_set_of_trigrams(spark):
    bands = evaluate(
        spark,
        lambda value: signatures.minhash_bands(value, 6, 3),
        ["ABCABC", "XYZ", "BCABCAB"],
    )
    assert bands[0] == bands[2]
    assert not set(bands[0]) & set(bands[1])


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_band_parameters_meet_target_false_negative_rate(threshold):
    num_bands, rows_per_band = signatures.choose_band_parameters(threshold, 0.01)
    assert (1 - threshold**rows_per_band) ** num_bands <= 0.01
