"""Formatting, parsing and escaping of input and series file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    transform,
    unhex,
    url_decode,
    when,
)

from tracetide.functions import as_column

# Number of part files in a full trace.
FILES_PER_TRACE = 500

# An input file name contains the part number and the total file count, each padded to five digits.
_PART_FORMAT = "part-%05d-of-%05d.csv"
PART_NAME_PATTERN = r"part-([0-9]{5})-of-[0-9]{5}\.csv"

# A series file path contains the job (or "all") and the step. The step is in microseconds, despite the suffix.
SERIES_PATH_FORMAT = "resources/%s/%d_ms.csv"
_SERIES_PATTERN = r"\Aresources/[^/]+/([0-9]+)_ms\.csv\z"

# Spark skips hidden files and decompresses files by extension, and file systems reject some characters.
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 ()._-]*\z"
_RESERVED_SUFFIX_PATTERN = (
    r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)\z"
)
_ESCAPE_PREFIX = "hex~"


def format_part_file_name(
    file_no: Column | str, n_files: int = FILES_PER_TRACE
) -> Column:
    """Build the input file name for a part number."""
    return format_string(_PART_FORMAT, file_no, lit(n_files))


def parse_part_file_no(file_name: Column | str) -> Column:
    """Extract the part number from an input file name, or null if the name does not match."""
    return regexp_extract(file_name, rf"\A{PART_NAME_PATTERN}\z", 1).try_cast("int")


def format_series_path(job: Column | str, step: Column | int) -> Column:
    """Build the path of a series file, relative to the results folder."""
    return format_string(SERIES_PATH_FORMAT, job, as_column(step))


def parse_series_step(file_path: Column | str) -> Column:
    """Extract the step in microseconds from a series file path, or null if the path does not match."""
    return regexp_extract(file_path, _SERIES_PATTERN, 1).try_cast("long")


def escape_name(name: Column | str) -> Column:
    """Hex-encode a data-derived file name if it is unsafe to write and read back. Safe names are unchanged."""
    name = as_column(name)
    is_safe = name.rlike(_SAFE_NAME_PATTERN) & ~name.rlike(_RESERVED_SUFFIX_PATTERN)
    return when(is_safe, name).otherwise(concat(lit(_ESCAPE_PREFIX), F.hex(name)))


def escape_compressed_name(name: Column) -> Column:
    """Like :func:`escape_name`, but preserve a trailing ``.gz``. Use for files that are actually compressed."""
    stem = left(name, length(name) - len(".gz"))
    return when(name.endswith(".gz"), concat(escape_name(stem), lit(".gz"))).otherwise(
        escape_name(name)
    )


def escape_path(path: Column | str) -> Column:
    """Escape each segment of a data-derived relative path to prevent path traversal."""
    return array_join(transform(split(path, "/"), escape_name), "/")


def unescape_name(name: Column) -> Column:
    """Reverse :func:`escape_name` or :func:`escape_compressed_name`."""
    pattern = rf"\A{_ESCAPE_PREFIX}((?:[0-9A-F]{{2}})*)((?:\.gz)?)\z"
    decoded = concat(
        unhex(regexp_extract(name, pattern, 1)).cast("string"),
        regexp_extract(name, pattern, 2),
    )
    return when(
        name.startswith(_ESCAPE_PREFIX) & name.rlike(pattern), decoded
    ).otherwise(name)


def decode_uri(text: Column | str) -> Column:
    """Decode the percent-encoding in Spark's file metadata, where a plus sign is a literal rather than a space."""
    text = as_column(text)
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)
