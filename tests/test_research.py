"""Compare the generalized cohort with a Python reference that applies one generalization level at a time."""

import re
from collections import Counter

import pytest

from chartfold.operators.research import GENERALIZATION_LEVELS
from chartfold.plans import research, research_sql
from tests.support import run_duckdb_query, to_sorted_tuples

SUPPRESSED_VALUES = (None,) * 5


def generalize_to_level(level, person):
    band_width, prefix_length = GENERALIZATION_LEVELS[level]
    birth_year = person["birth_year"]
    postal_code = person["postal_code"] or ""
    band = (
        (None, None)
        if birth_year is None
        else (
            birth_year // band_width * band_width,
            birth_year // band_width * band_width + band_width - 1,
        )
    )
    prefix = (
        postal_code[:prefix_length]
        if prefix_length and re.fullmatch("[0-9]{5}", postal_code)
        else None
    )
    return (person["gender"], *band, prefix, level)


@pytest.mark.parametrize("folder, min_group", [("medium_folder", 5), ("odd_folder", 2)])
def test_generalizes_each_person_to_finest_k_anonymous_level(
    spark, request, folder, min_group
):
    folder = request.getfixturevalue(folder)
    remaining, expected = run_duckdb_query(folder, research_sql.COHORT), {}
    for level in range(len(GENERALIZATION_LEVELS)):
        quasi_identifiers = {
            person["patient_id"]: generalize_to_level(level, person)
            for person in remaining
        }
        group_sizes = Counter(quasi_identifiers.values())
        expected |= {
            patient_id: values
            for patient_id, values in quasi_identifiers.items()
            if group_sizes[values] >= min_group
        }
        remaining = [
            person for person in remaining if person["patient_id"] not in expected
        ]
    assert expected and remaining
    expected |= {person["patient_id"]: SUPPRESSED_VALUES for person in remaining}

    actual = to_sorted_tuples(
        research.research_cohort_generalized(spark, folder, min_group=min_group)
    )
    assert Counter(actual) == Counter(expected.values())
    assert (
        min(Counter(row for row in actual if row != SUPPRESSED_VALUES).values())
        >= min_group
    )
