"""Keys derived from words and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between the word and the file name in a packed key: 'word#file.txt'.
KEY_SEPARATOR = "#"
# Number of trailing characters stripped from a file name to build its label (the length of '.txt').
SUFFIX_LENGTH = 4


def document_label(file_name: Column) -> Column:
    """Build a file's report label by removing the last four characters and all hyphens from its name.

    Labels are not unique across files, and a short file name produces an empty label.
    """
    return F.replace(
        F.left(file_name, F.length(file_name) - SUFFIX_LENGTH), F.lit("-"), F.lit("")
    )


def pack_key(word: Column, file_name: Column) -> Column:
    """Build a composite key from a word and a file name, for formats with a single key field."""
    return F.concat(word, F.lit(KEY_SEPARATOR), file_name)


def unpack_file_name(key: Column) -> Column:
    """Extract the file name after the last separator of a packed key."""
    return F.substring_index(key, KEY_SEPARATOR, -1)


def unpack_word(key: Column) -> Column:
    """Extract the word before the last separator of a packed key, or an empty string if it has no separator."""
    return F.left(key, F.length(key) - F.length(unpack_file_name(key)) - 1)


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Hash the key to a deterministic bucket id from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
