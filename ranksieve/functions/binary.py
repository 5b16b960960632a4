"""Helpers for extracting multiple slices from a binary column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def map_binary_slices(
    content: Column, positions: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(content, position)`` to each element of the ``positions`` array.

    Spark copies a binary column every time a lambda references it, which would be quadratic in its
    length. Binding it to a lambda variable reads it only once.
    """

    def extract_slices(bound_content: Column) -> Column:
        return transform(positions, lambda position: slice_fn(bound_content, position))

    return transform(array(content), extract_slices)[0]
