"""Export word counts for numerical tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.counts import count_words_by_document
from lexitally.operators.indexes import build_document_vectors, assign_word_ids
from lexitally.rules import TokenRules
from lexitally.sources import filesystem
from lexitally.sources.scratch import materialize, save_table, scratch_scope


def export_term_document_matrix(
    lines: DataFrame, rules: TokenRules, output: str
) -> DataFrame:
    """Save ``<output>/vocabulary`` and one sparse vector per file in ``<output>/vectors``; return the vectors.

    A file without words has empty ``word_ids`` and ``counts``.
    """
    filesystem.require_path_absent(lines.sparkSession, output)
    with scratch_scope(lines.sparkSession):
        counts = materialize(count_words_by_document(lines, rules))
        vocabulary = save_table(assign_word_ids(counts), f"{output}/vocabulary")
        vectors = (
            lines.select("file_name")
            .distinct()
            .join(build_document_vectors(counts, vocabulary), "file_name", "left")
        )
        empty_array = F.array().cast("array<long>")
        filled_vectors = vectors.withColumns(
            {name: F.coalesce(name, empty_array) for name in ("word_ids", "counts")}
        )
        return save_table(filled_vectors, f"{output}/vectors")
