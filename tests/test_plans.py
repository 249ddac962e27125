"""Test built-in queries against reference SQL on sample and edge-case data, and run them on empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from lexitally.cli import get_available_queries
from lexitally.plans import counts, reports
from lexitally.sources.tables import SCHEMAS
from tests.helpers import arrow_to_sorted_rows
from tests.large_data import lowered_thresholds

QUERIES = get_available_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
} | {
    "format_report": reports.CORPUS_REPORT_SQL,
    "stream_word_counts": counts.COUNT_WORDS_SQL,
    "write_counts": counts.COUNT_WORDS_BY_DOCUMENT_SQL,
}


def run_query_and_sql(spark, name, data_dir):
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return (
            QUERIES[name](spark, data_dir).toArrow(),
            conn.sql(STATEMENTS[name]).to_arrow_table(),
        )


def submit_selected_queries(request, run_query):
    """Return a future for each query that the selected tests need from the requesting fixture.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return submit_selected_queries(
        request, lambda name: run_query_and_sql(spark, name, sample_dir)
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with lowered_thresholds(spark):
        return submit_selected_queries(
            request, lambda name: run_query_and_sql(spark, name, odd_dir)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return submit_selected_queries(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows > 0
    for actual_row, expected_row in zip(
        arrow_to_sorted_rows(actual), arrow_to_sorted_rows(expected), strict=True
    ):
        approx_row = [
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ]
        assert list(actual_row) == approx_row


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(on_sample, name):
    assert_same_rows(*on_sample[name].result())


@pytest.mark.parametrize("name", STATEMENTS)
def test_large_data_code_paths_match_sql_on_edge_cases(on_odd_rows, name):
    assert_same_rows(*on_odd_rows[name].result())


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(on_empty_tables, name):
    expected_row_counts = {"total_words": 4, "approx_vocabulary_size": 1}
    assert len(on_empty_tables[name].result()) == expected_row_counts.get(name, 0)
