"""Compare reports, audits and statistics with pure-Python reference implementations independent of their SQL."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from lexitally.cli import get_available_queries
from tests.brute_force import (
    corpus,
    counts_by,
    labels,
    read_patterns,
    read_stop_words,
    table,
    top,
    word_counts,
    words,
)
from tests.helpers import sort_nulls_first, collect_sorted


def rank_by_count(counts, k=100):
    return [(rank, word, count) for rank, (word, count) in enumerate(top(counts, k), 1)]


def rank_by_score(entries):
    """Rank the top 100 (word, *metrics, score) entries by descending score, breaking ties by word."""
    top_entries = sorted(entries, key=lambda entry: (-round(entry[-1], 6), entry[0]))[
        :100
    ]
    return [(rank, *entry) for rank, entry in enumerate(top_entries, 1)]


def count_tokens_by_file(data_dir):
    patterns = read_patterns(data_dir)
    file_counts = defaultdict(Counter)
    for row in corpus(data_dir):
        file_counts[row["file_name"]].update(words(row["text"], patterns, shaped=False))
    return file_counts


def build_inverted_index(data_dir):
    postings = defaultdict(Counter)
    for name, counts in counts_by(data_dir, "file_name").items():
        for word, count in counts.items():
            postings[word][name] = count
    return postings


def count_words_by_date(data_dir, truncate_date):
    counts_by_date = defaultdict(Counter)
    for row in corpus(data_dir):
        if row["written_at"] and row["words"]:
            counts_by_date[truncate_date(row["written_at"].date())].update(row["words"])
    return dict(sorted(counts_by_date.items()))


def count_words_by_profile(data_dir):
    patterns = read_patterns(data_dir)
    stop_words = read_stop_words(data_dir)
    profiles = {
        "clean": (patterns, stop_words),
        "coded_document": (patterns, stop_words, False),
        "coded_corpus": (patterns,),
        "published": (),
    }
    lines = [row["text"] for row in corpus(data_dir)]
    return {
        name: Counter(word for line in lines for word in words(line, *args))
        for name, args in profiles.items()
    }


def read_valid_saved_counts(data_dir, name):
    """Yield the valid rows of a saved counts table whose word passes all token filters."""
    stop_words = read_stop_words(data_dir)
    for row in table(data_dir, name):
        word, _, file = (
            (row["packed_key"] or "").rpartition("#")
            if "packed_key" in row
            else (row["word"], "", "any")
        )
        if word and file and (row["cnt"] or 0) > 0 and len(word) >= 3:
            if word not in stop_words and not re.fullmatch("[-+]?[0-9]*", word):
                yield row["run_id"], word, file, row["cnt"]


def input_folder_audit(data_dir):
    for row in table(data_dir, "raw_files"):
        path, content = row["file_path"], row["raw_bytes"]
        status = (
            "nested"
            if "/" in path
            else "hidden" if path[0] in "_." else "read" if content else "empty"
        )
        is_valid_utf8 = content.decode(errors="ignore").encode() == content
        yield path, status, len(content), len(content.splitlines()), content.startswith(
            b"\xef\xbb\xbf"
        ), is_valid_utf8


def label_documents(data_dir):
    folders = defaultdict(list)
    for row in corpus(data_dir):
        folders[row["file_name"]].append(row["folder"])
    label_by_file = {name: name[:-4].replace("-", "") for name in folders}
    files_per_label = Counter(label_by_file.values())
    for name, label in label_by_file.items():
        status = (
            "empty" if not label else "shared" if files_per_label[label] > 1 else "ok"
        )
        yield name, label, len(set(folders[name])), len(folders[name]), files_per_label[
            label
        ], status


def union_corpora(data_dir):
    rules = read_patterns(data_dir), read_stop_words(data_dir)
    lines = [
        line
        for row in table(data_dir, "documents")
        for line in re.split("\r\n|\r|\n", row["text"] or "")
    ]
    document_counts = Counter(word for line in lines for word in words(line, *rules))
    inputs = [
        word_counts(data_dir),
        counts_by(data_dir, "folder")["annex"],
        document_counts,
    ]
    return [
        (word, count, sum(word in counts for counts in inputs))
        for word, count in sum(inputs, Counter()).items()
    ]


def total_words(data_dir):
    return [
        (name, counts.total(), len(counts))
        for name, counts in count_words_by_profile(data_dir).items()
    ]


def rule_profile_comparison(data_dir):
    rankings = [
        {word: rank for rank, word, _ in rank_by_count(counts)}
        for counts in count_words_by_profile(data_dir).values()
    ]
    return [
        (word, *(ranks.get(word) for ranks in rankings))
        for word in set().union(*rankings)
    ]


def token_filter_funnel(data_dir):
    stop_words = read_stop_words(data_dir)
    line_counts = Counter(row["file_name"] for row in corpus(data_dir))
    for name, tokens in count_tokens_by_file(data_dir).items():
        outcome_counts = [0, 0, 0, 0]
        for token, count in tokens.items():
            matches = [
                len(token) < 3,
                bool(re.fullmatch("[-+]?[0-9]*", token)),
                token in stop_words,
                True,
            ]
            outcome_counts[matches.index(True)] += count
        yield name, line_counts[name], tokens.total(), *outcome_counts


def stop_word_usage(data_dir):
    file_counts = count_tokens_by_file(data_dir).values()
    for word, num_entries in Counter(
        row["word"] for row in table(data_dir, "stop_words") if row["word"] is not None
    ).items():
        yield word, num_entries, sum(tokens[word] for tokens in file_counts), sum(
            word in tokens for tokens in file_counts
        )


def leftover_punctuation(data_dir):
    counts = word_counts(data_dir)
    for char in {
        char
        for word in counts
        for char in word
        if unicodedata.category(char)[0] not in "LMN"
    }:
        matches = {word: count for word, count in counts.items() if char in word}
        yield ord(char), sum(word.count(char) * n for word, n in matches.items()), len(
            matches
        ), top(matches)[0][0]


def top_words_with_ties(data_dir):
    for name, counts in counts_by(data_dir, "file_name").items():
        for rank, word, count in rank_by_count(counts, None):
            if (
                tied_rank := 1 + sum(other > count for other in counts.values())
            ) <= 100:
                yield name, word, count, tied_rank, rank <= 100


def common_top_words(data_dir):
    file_counts = counts_by(data_dir, "file_name")
    corpus_counts = word_counts(data_dir)
    entries_by_word = defaultdict(list)
    for counts in file_counts.values():
        for rank, word, count in rank_by_count(counts):
            entries_by_word[word].append((rank, count))
    for word, entries in entries_by_word.items():
        yield word, len(entries), len(entries) == len(file_counts), min(entries)[
            0
        ], sum(n for _, n in entries), corpus_counts[word]


def top_words_by_catalog(data_dir):
    authors = labels(data_dir, "author")
    genres = labels(data_dir, "genre")
    groups = defaultdict(Counter)
    for name, counts in counts_by(data_dir, "file_name").items():
        author = authors.get(name, "")
        genre = genres.get(name, "")
        for key in (
            ("author_genre", author, genre),
            ("author", author, "*"),
            ("genre", "*", genre),
            ("all", "*", "*"),
        ):
            groups[key] += counts
    return [
        (*key, *entry)
        for key, counts in groups.items()
        for entry in rank_by_count(counts)
    ]


def reconcile_saved_counts(data_dir):
    totals = defaultdict(lambda: [0, 0])
    for table_index, name in enumerate(["saved_file_counts", "saved_word_counts"]):
        for run_id, word, _, count in read_valid_saved_counts(data_dir, name):
            totals[run_id, word][table_index] += count
    return [
        (*key, *table_totals)
        for key, table_totals in totals.items()
        if table_totals[0] != table_totals[1]
    ]


def rollup_saved_counts(data_dir):
    counts = Counter()
    files_by_word = defaultdict(set)
    for _, word, file, count in read_valid_saved_counts(data_dir, "saved_file_counts"):
        counts[word] += count
        files_by_word[word].add(file)
    return [
        (rank, word, count, len(files_by_word[word]))
        for rank, word, count in rank_by_count(counts)
    ]


def collocations(data_dir):
    bigrams = [bigram for row in corpus(data_dir) for bigram in pairwise(row["words"])]
    first_counts, second_counts = map(Counter, zip(*bigrams, strict=True))
    for (first, second), count in Counter(bigrams).items():
        if count >= 5:
            yield first, second, count, math.log2(
                count * len(bigrams) / (first_counts[first] * second_counts[second])
            )


def word_cooccurrence(data_dir):
    cooccurrences = defaultdict(list)
    for row in corpus(data_dir):
        for pos, word in enumerate(row["words"]):
            for other in row["words"][pos + 1 : pos + 6]:
                cooccurrences[min(word, other), max(word, other)].append(
                    row["file_name"]
                )
    return [
        (a, b, len(files), len(set(files)))
        for (a, b), files in cooccurrences.items()
        if a != b and len(files) >= 2
    ]


def keyword_in_context(data_dir):
    unique_lines = {
        (row["file_name"], row["folder"], row["byte_offset"]): row
        for row in corpus(data_dir)
    }
    patterns = read_patterns(data_dir)
    file_counts = defaultdict(Counter)
    for row in unique_lines.values():
        file_counts[row["file_name"]].update(row["words"])
    keywords = {
        name: top(counts)[0][0] for name, counts in file_counts.items() if counts
    }
    for key, row in unique_lines.items():
        tokens = words(row["text"], patterns, shaped=False)
        for pos, token in enumerate(tokens):
            if token == keywords.get(row["file_name"]):
                yield *key, pos + 1, token, " ".join(tokens[:pos][-3:]), " ".join(
                    tokens[pos + 1 :][:3]
                )


def frequency_spectrum(data_dir):
    counts = list(word_counts(data_dir).values())
    for cutoff in set(counts):
        retained_counts = [count for count in counts if count >= cutoff]
        yield cutoff, counts.count(cutoff), len(retained_counts), sum(retained_counts)


def file_vocabulary_profile(data_dir):
    file_counts = counts_by(data_dir, "file_name")
    for name in {row["file_name"] for row in corpus(data_dir)}:
        counts = sorted(file_counts.get(name, {}).values(), reverse=True)
        probs = [count / sum(counts) for count in counts]
        entropy_and_coverage = (
            (-sum(p * math.log2(p) for p in probs), sum(probs[:100]))
            if counts
            else (None, None)
        )
        yield name, sum(counts), len(counts), counts.count(1), *entropy_and_coverage


def zipf_fit(data_dir):
    for name, counts in counts_by(data_dir, "file_name").items():
        if len(set(counts.values())) > 1:
            x = np.log(np.arange(1, len(counts) + 1))
            y = np.log(sorted(counts.values(), reverse=True))
            yield name, len(counts), *np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2


def word_dispersion(data_dir):
    file_totals = Counter(
        {
            name: counts.total()
            for name, counts in counts_by(data_dir, "file_name").items()
        }
    )
    for word, postings in build_inverted_index(data_dir).items():
        deviations = [
            abs(postings[name] / postings.total() - total / file_totals.total())
            for name, total in file_totals.items()
        ]
        yield word, postings.total(), len(postings), max(postings.values()), sum(
            deviations
        ) / 2


def tfidf_keywords(data_dir):
    file_counts = counts_by(data_dir, "file_name")
    doc_freq = {
        word: len(postings) for word, postings in build_inverted_index(data_dir).items()
    }
    for name, counts in file_counts.items():
        scores = [
            (word, n, doc_freq[word], n * math.log(len(file_counts) / doc_freq[word]))
            for word, n in counts.items()
        ]
        yield from (
            (name, *entry)
            for entry in rank_by_score(entry for entry in scores if entry[-1] > 0)
        )


def top_files_per_word(data_dir):
    index = build_inverted_index(data_dir).items()
    return [
        (word, *entry, entry[-1] / postings.total())
        for word, postings in index
        for entry in rank_by_count(postings, 10)
    ]


def distinctive_words(data_dir):
    corpus_counts = word_counts(data_dir)
    author_by_file = labels(data_dir, "author")
    author_counts = defaultdict(Counter)
    for name, counts in counts_by(data_dir, "file_name").items():
        author_counts[author_by_file.get(name)] += counts
    for author in author_counts.keys() - {None}:
        share, scores = author_counts[author].total() / corpus_counts.total(), []
        for word, count in author_counts[author].items():
            cells = (count, share * corpus_counts[word]), (
                corpus_counts[word] - count,
                (1 - share) * corpus_counts[word],
            )
            if count > cells[0][1]:
                scores.append(
                    (
                        word,
                        count,
                        cells[1][0],
                        2
                        * sum(n * math.log(n / expected) for n, expected in cells if n),
                    )
                )
        yield from ((author, *entry) for entry in rank_by_score(scores))


def weekly_rank_changes(data_dir):
    weekly_counts = count_words_by_date(
        data_dir, lambda day: day - timedelta(day.weekday())
    )
    for week_start, counts in weekly_counts.items():
        previous_week = {
            word: (rank, count)
            for rank, word, count in rank_by_count(
                weekly_counts.get(week_start - timedelta(7), {}), None
            )
        }
        yield from (
            (week_start, rank, word, count, *previous_week.get(word, (None, 0)))
            for rank, word, count in rank_by_count(counts)
        )


def vocabulary_growth(data_dir):
    cumulative_counts = Counter()
    for day, counts in count_words_by_date(data_dir, lambda day: day).items():
        num_new_words = len(counts.keys() - cumulative_counts.keys())
        cumulative_counts += counts
        yield day, counts.total(), len(
            counts
        ), num_new_words, cumulative_counts.total(), len(cumulative_counts)


EXPECTED = {
    name: globals()[name] for name in get_available_queries() if name in globals()
}


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    queries = get_available_queries()
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(
                lambda query: collect_sorted(query(spark, odd_dir)), queries[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_python_reference(results, odd_dir, name):
    expected = sort_nulls_first(EXPECTED[name](odd_dir))
    approx_expected = [
        tuple(pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row)
        for row in expected
    ]
    assert results[name].result() == approx_expected != []
