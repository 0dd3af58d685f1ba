"""Pack NumPy arrays into binary values per destination to avoid shuffling one row per element."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.llm.arrays import run_starts
from crawlprep.llm.batches import binary_column, binary_parts


def parts_for(df: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of about ``partition_bytes`` the ``text`` column needs."""
    total_bytes = df.agg(F.sum(F.octet_length("text") + 32)).first()[0]
    return 1 + (total_bytes or 0) // partition_bytes


def scatter(to: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack each column into one row per destination in ``to``, preserving element order."""
    order = np.argsort(
        to.astype(np.uint16) if to.max(initial=0) < 2**16 else to, kind="stable"
    )
    starts = run_starts(to[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: binary_column(values[order], offsets) for name, values in columns.items()
    }
    return pa.table({"to": to[order[starts]].astype(np.int32), **packed})


def gather(table: pa.Table, column: str, dtype: np.dtype | type) -> np.ndarray:
    """Unpack a column written by :func:`scatter` into one concatenated array."""
    return binary_parts(table[column])[0].view(dtype)


def element_counts(table: pa.Table, column: str, dtype: np.dtype | type) -> np.ndarray:
    """Return the number of packed elements in each row of ``column``."""
    return pc.binary_length(table[column]).to_numpy() // np.dtype(dtype).itemsize


def positions_in(
    distinct_values: np.ndarray | pa.Array, values: np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``distinct_values``, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), pa.array(distinct_values))
        .fill_null(-1)
        .to_numpy()
    )
