"""Column expressions for parsing and validating file paths. Paths are never normalised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

# Length limits supported by common file systems, in bytes.
MAX_NAME_BYTES = 255
MAX_PATH_BYTES = 3072


def extension(path: str = "file_path") -> Column:
    """Return the text after the last dot, or an empty string if the file name has no dot."""
    return regexp_extract(path, r"\.([^./]*)\z", 1)


def parent_folder(path: str = "file_path") -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return expr(
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)))"
    )


def ancestor_folders(path: str = "file_path") -> Column:
    """Return the root (an empty string) followed by every path prefix that ends in a slash."""
    prefix = f"if(depth = 0, '', substring_index({path}, '/', depth) || '/')"
    return expr(f"transform(split({path}, '/'), (name, depth) -> {prefix})")


def is_safe_relative_path(path: str = "file_path") -> Column:
    """Check that the path is a valid relative file path that cannot escape its base directory."""
    is_valid_segment = (
        f"name NOT IN ('', '.', '..') AND octet_length(name) <= {MAX_NAME_BYTES}"
    )
    return expr(
        f"octet_length({path}) <= {MAX_PATH_BYTES} AND NOT contains({path}, chr(0)) "
        f"AND forall(split({path}, '/'), name -> {is_valid_segment})"
    )
