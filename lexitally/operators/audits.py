"""Data quality reports on the input files, for review before a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keys import document_label
from lexitally.operators.joins import join_lookup
from lexitally.sources.scratch import materialize

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def audit_files(archive: DataFrame) -> DataFrame:
    """Report the size and encoding of each ``file_path, raw_bytes`` row, and whether a run would read it.

    ``status`` is the first of 'nested', 'hidden', 'empty' or 'read' that applies.
    """
    path = F.col("file_path")
    content = F.col("raw_bytes")
    status = (
        F.when(path.contains("/"), "nested")
        .when(path.startswith("_") | path.startswith("."), "hidden")
        .when(F.length(content) == 0, "empty")
        .otherwise("read")
    )
    # Latin-1 maps each byte to one character, so line endings can be counted in any encoding.
    text = F.col("text")
    num_line_endings = (
        _count_occurrences(text, "\n")
        + _count_occurrences(text, "\r")
        - _count_occurrences(text, "\r\n")
    )
    has_unterminated_line = (text != "") & ~text.endswith("\n") & ~text.endswith("\r")
    return archive.withColumn("text", F.decode(content, "ISO-8859-1")).select(
        "file_path",
        status.alias("status"),
        F.length(content).cast("long").alias("n_bytes"),
        (num_line_endings + has_unterminated_line.cast("long")).alias("n_lines"),
        (F.substring(content, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)).alias(
            "has_bom"
        ),
        F.is_valid_utf8(content.cast("string")).alias("valid_utf8"),
    )


def label_documents(lines: DataFrame) -> DataFrame:
    """Return each file name's report label ``doc``, its size, and the number of names sharing that label.

    ``status`` is 'empty' if the file gets no report, 'shared' if its report also covers other
    files, and otherwise 'ok'.
    """
    files = materialize(
        lines.groupBy("file_name")
        .agg(F.count_distinct("folder").alias("folders"), F.count("*").alias("n_lines"))
        .withColumn("doc", document_label(F.col("file_name")))
    )
    label_counts = files.groupBy("doc").agg(F.count("*").alias("names_sharing"))
    status = (
        F.when(F.col("doc") == "", "empty")
        .when(F.col("names_sharing") > 1, "shared")
        .otherwise("ok")
    )
    return join_lookup(files, label_counts, ["doc"]).select(
        "file_name",
        "doc",
        "folders",
        "n_lines",
        "names_sharing",
        status.alias("status"),
    )


def _count_occurrences(text: Column, substring: str) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring), F.lit(""))
    )
    return (removed_bytes / len(substring)).cast("long")
