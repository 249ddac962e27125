"""Test keyword search over a saved index."""

import math

import pytest

from lexitally import TokenRules
from lexitally.jobs.search import save_search_index, search_files
from tests.helpers import create_df, collect_sorted

RULES = TokenRules(patterns=[";"], stop_words=["the"])


def test_saved_index_serves_multiple_queries(spark, tmp_path):
    lines = [
        ("a", "sea sea wind"),
        ("b", "the sea"),
        ("c", "rain rain"),
        ("wordless", "the"),
    ]
    index_path = str(tmp_path / "index")
    save_search_index(
        create_df(spark, lines, "file_name string, text string"), RULES, index_path
    )

    idf = math.log(1 + 1.5 / 2.5)
    assert collect_sorted(
        search_files(spark, index_path, ["The SEA; sea fog", "the", "fog"], RULES)
    ) == [
        ("The SEA; sea fog", 1, "b", pytest.approx(idf * 2.2 / (1 + 1.2 * 0.625))),
        ("The SEA; sea fog", 2, "a", pytest.approx(idf * 4.4 / (2 + 1.2 * 1.375))),
    ]
    assert [
        row[2]
        for row in collect_sorted(
            search_files(spark, index_path, ["rain wind"], RULES, k=1)
        )
    ] == ["c"]
    assert collect_sorted(search_files(spark, index_path, [], RULES)) == []
