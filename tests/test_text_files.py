"""Tests for reading text file directories, stop word lists and skip pattern lists."""

import pytest
from pyspark.errors import AnalysisException, PythonException

from lexitally import load_rules, scan_text_lines, scan_with_file_name
from lexitally.plans import text
from lexitally.sources import lists
from lexitally.sources.archive import unpack_archive
from lexitally.sources.lists import load_patterns, load_stop_words, write_stop_words
from tests import brute_force
from tests.helpers import create_df, collect_sorted
from tests.made_up_tables import START_TIME


@pytest.mark.parametrize("data", ["odd_dir", "larger_sample_dir"])
def test_archive_scan_matches_raw_file_contents(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert collect_sorted(text.scan_text_lines(spark, data_dir)) == sorted(
        brute_force.read_raw_file_lines(data_dir)
    )


def test_recursive_scan_includes_subdirectories(spark, odd_dir):
    expected = brute_force.read_raw_file_lines(odd_dir) + [("nested.txt", "unseen")] * 2
    assert collect_sorted(text.scan_with_file_name(spark, odd_dir)) == sorted(expected)


def test_scan_accepts_files_directories_and_globs(spark, tmp_path):
    for name in ("one a/x.txt", "one a/deep/y.txt", "one b/z.txt"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("line\n")

    def scan_names(*inputs):
        return [
            name
            for name, _ in collect_sorted(
                scan_with_file_name(spark, [f"{tmp_path}/{path}" for path in inputs])
            )
        ]

    assert (
        scan_names("one a/x.txt")
        == scan_names("one a/")
        == scan_names("one a/*.txt")
        == ["x.txt"]
    )
    assert scan_names("one*") == scan_names("one a", "one b") == ["x.txt", "z.txt"]
    assert scan_names("one a", "one a") == ["x.txt", "x.txt"]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        scan_text_lines(spark, str(tmp_path / "missing"))


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leaves the folder"):
        unpack_archive(
            create_df(spark, [("../outside.txt", START_TIME, b"x")], "raw_files"),
            str(tmp_path / "inside"),
        )
    assert not (tmp_path / "outside.txt").exists()


def test_list_entries_preserve_case_and_whitespace(spark, tmp_path):
    stop_words_path = tmp_path / "stop.txt"
    patterns_path = tmp_path / "patterns.txt"
    stop_words_path.write_bytes(b"the\r\n Sea \nthe\n\n")
    patterns_path.write_bytes(b"\xef\xbb\xbf\\.\r\n\r\n,\r\\.\n; ")

    assert collect_sorted(load_stop_words(spark, str(stop_words_path))) == [
        ("",),
        (" Sea ",),
        ("the",),
    ]
    assert collect_sorted(load_patterns(spark, str(patterns_path))) == [
        (0, r"\."),
        (2, ","),
        (4, "; "),
    ]
    rules = load_rules(
        spark, stop_words=str(stop_words_path), patterns=str(patterns_path)
    )
    assert (rules.patterns, rules.stop_words) == ((r"\.", ",", "; "), {"the", " Sea "})


@pytest.mark.parametrize("name", ["missing.txt", "_hidden.txt"])
def test_missing_or_hidden_stop_word_file_raises(spark, tmp_path, name):
    (tmp_path / "_hidden.txt").write_text("the\n")
    with pytest.raises(FileNotFoundError):
        load_stop_words(spark, str(tmp_path / name))


def test_stop_words_round_trip(spark, tmp_path):
    stop_words_df = create_df(
        spark, [("b",), (" a",), (None,), ("b",), ("two\nlines",)], "stop_words"
    )
    write_stop_words(stop_words_df, str(tmp_path / "list"))
    assert collect_sorted(load_stop_words(spark, str(tmp_path / "list"))) == [
        (" a",),
        ("b",),
    ]


def test_pattern_limit_excludes_blanks_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(lists, "MAX_PATTERNS", 2)
    entries = list(enumerate(["", "b", None, "b", "a", "a"]))

    assert lists.pattern_positions(create_df(spark, entries, "skip_patterns")) == {
        "b": 1,
        "a": 4,
    }
    with pytest.raises(ValueError, match="at most 2"):
        lists.pattern_positions(create_df(spark, [*entries, (9, "c")], "skip_patterns"))
