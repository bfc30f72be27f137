"""Each exact query against its reference SQL run by DuckDB over the same Parquet tables.

Runs at two scales of the generated tables and on the small table set with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from berth.plans import files, modeling, passengers, profiling, survival
from tests.conftest import assert_same_rows, data_root, duck_rows

TABLES = ["passenger_train", "passenger_test", "manifest_lines", "manifest_changes"]

CASES = [
    (profiling.row_count, profiling.ROW_COUNT_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.missing_rows, profiling.MISSING_AGE_ROWS_SQL),
    (profiling.value_counts, profiling.PORT_COUNTS_SQL),
    (profiling.most_frequent, profiling.MODAL_PORT_SQL),
    (profiling.preview, profiling.FIRST_FIVE_SQL),
    (profiling.age_summary, profiling.AGE_SUMMARY_SQL),
    (profiling.fare_summary, profiling.FARE_SUMMARY_SQL),
    (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.profile_compare, profiling.PROFILE_COMPARE_SQL),
    (profiling.column_median_exact, profiling.LOWER_MEDIANS_SQL),
    (profiling.duplicate_passengers, profiling.REPEATED_IDS_SQL),
    (profiling.dedup_passengers, profiling.AGREED_PASSENGERS_SQL),
    (survival.rate_by_class, survival.RATE_BY_CLASS_SQL),
    (survival.rate_by_sex, survival.RATE_BY_SEX_SQL),
    (survival.rate_by_family_size, survival.RATE_BY_FAMILY_SIZE_SQL),
    (survival.rate_by_port, survival.RATE_BY_PORT_SQL),
    (survival.rate_by_title, survival.RATE_BY_TITLE_SQL),
    (survival.rate_by_age_group, survival.RATE_BY_AGE_GROUP_SQL),
    (survival.rate_by_fare_group, survival.RATE_BY_FARE_GROUP_SQL),
    (survival.rate_by_cabin_letter, survival.RATE_BY_CABIN_LETTER_SQL),
    (survival.rate_by_ticket, survival.RATE_BY_TICKET_SQL),
    (survival.rate_by_class_and_sex, survival.RATE_BY_CLASS_AND_SEX_SQL),
    (survival.survival_report, survival.SURVIVAL_REPORT_SQL),
    (passengers.title_extract, passengers.TITLE_TOKEN_SQL),
    (passengers.title_normalize, passengers.TITLE_CLASS_SQL),
    (passengers.family_size_query, passengers.FAMILY_SIZE_SQL),
    (passengers.is_alone_query, passengers.IS_ALONE_SQL),
    (passengers.age_group_query, passengers.AGE_BAND_SQL),
    (passengers.fare_group_query, passengers.FARE_BAND_SQL),
    (passengers.surname_query, passengers.SURNAME_SQL),
    (passengers.cabin_letter_query, passengers.CABIN_LETTER_SQL),
    (files.csv_write, files.PASSENGER_TABLE_SQL),
    (files.csv_read, files.PASSENGER_TABLE_SQL),
    (survival.ticket_fare_per_person, survival.FARE_PER_PERSON_SQL),
    (modeling.string_index, modeling.CATEGORY_INDEX_SQL),
    (modeling.one_hot, modeling.ONE_HOT_SQL),
    (modeling.category_drift, modeling.CATEGORY_DRIFT_SQL),
    (profiling.impute_port, profiling.MODE_FILLED_PORT_SQL),
]


def _scales():
    return [s for s in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]


@pytest.mark.parametrize("scale", _scales())
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_matches_reference_sql(spark, scale, query, sql):
    tables = os.path.join(data_root(), scale)
    expected = duck_rows(tables, sql, TABLES)
    assert_same_rows(query(spark, tables), expected)
