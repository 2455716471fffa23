"""Running Python over a column in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# By default a slice holds this many bytes or list items besides its last value, or 256 rows.
_MAX_SLICE_SIZE = 2**18
_MIN_ROW_SIZE = 2**10


def iter_slices(values: pa.Array, size: int = _MAX_SLICE_SIZE) -> Iterator[slice]:
    """Cut texts, bytes or lists into runs of rows whose Python form is small."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = np.maximum(measure(values).fill_null(0).to_numpy(), _MIN_ROW_SIZE)
    _, starts = np.unique((sizes.cumsum() - sizes) // size, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def map_slices(
    values: Column,
    prepare: Callable[[], Callable[[pa.Array], Iterable]],
    returns: str,
    size: int = _MAX_SLICE_SIZE,
) -> Column:
    """Convert a column slice by slice; null stays null.

    ``prepare`` runs once per task and returns the converter. That gets the values of a slice that
    are not null, at least one, and gives a result of the SQL type ``returns`` for each.
    """
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = prepare()
        for part in (
            batch[rows] for batch in batches for rows in iter_slices(batch, size)
        ):
            present = part.is_valid().to_pylist()
            results = iter(convert(part.drop_null()) if any(present) else ())
            yield pa.array(
                [next(results) if here else None for here in present], arrow_type
            )

    return F.arrow_udf(convert_batches, result_type)(values)


def map_values(values: Column, convert: Callable, returns: str) -> Column:
    """Like ``map_slices``, for a function of one value that needs no preparation."""
    return map_slices(
        values, lambda: lambda part: list(map(convert, part.to_pylist())), returns
    )


def to_valid_utf8(text: Column | str) -> Column:
    """A column as text that Python can read: bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(text)
