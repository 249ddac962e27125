"""Word count jobs that read text and write counts to ``<output>/counts`` for the ranking jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keys import KEY_SEPARATOR
from lexitally.jobs.output_folder import COUNTS, write_skipped_files, write_summary
from lexitally.operators.counts import count_words, count_words_by_document, total_words
from lexitally.rules import TokenRules
from lexitally.sources import filesystem
from lexitally.sources.count_files import CountFormat, write_counts
from lexitally.sources.scratch import materialize, scratch_scope


def save_file_counts(
    lines: DataFrame,
    rules: TokenRules,
    output: str,
    file_format: CountFormat = "parquet",
) -> int:
    """Save per-file word counts and return the number of skipped files.

    A packed SequenceFile key cannot be parsed if the file name contains ``#``, so such files are
    skipped and listed in ``<output>/set_aside``. Parquet supports any file name.
    """
    filesystem.require_path_absent(lines.sparkSession, output)
    should_skip = F.lit(file_format == "sequencefile") & F.col("file_name").contains(
        KEY_SEPARATOR
    )
    write_counts(
        count_words_by_document(lines.filter(~should_skip), rules),
        f"{output}/{COUNTS}",
        file_format,
    )
    num_skipped = write_skipped_files(lines.filter(should_skip), output)
    write_summary(lines.sparkSession, output, {"files_set_aside": num_skipped})
    return num_skipped


def save_corpus_counts(
    lines: DataFrame,
    rules: TokenRules,
    output: str,
    file_format: CountFormat = "parquet",
) -> int:
    """Save corpus-wide word counts and return ``input_words``, the token count after filtering."""
    spark = lines.sparkSession
    filesystem.require_path_absent(spark, output)
    with scratch_scope(spark):
        counts = materialize(count_words(lines, rules))
        write_counts(counts, f"{output}/{COUNTS}", file_format)
        totals = total_words(counts).first()
    write_summary(spark, output, totals.asDict())
    return totals.input_words
