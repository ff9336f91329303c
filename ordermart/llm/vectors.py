"""A set of query vectors against all vectors of a table, met in cells of bounded size.

The table's rows are dealt into blocks by their id and every query visits every block, so each
pair meets in exactly one cell.  Neither side is ever held whole by one task or by the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_CELL = 131_072
QUERIES_PER_CELL = 65_536
LEAST_ROWS_PER_CELL = 4_096


def usable_vectors(rows: DataFrame, vec_id: str, vector: str, *others: str) -> DataFrame:
    """``vec_id, vector, *others`` of the rows that can take part in a search.

    Left out are rows without an id or a vector, and vectors that are empty, hold a null, an infinite
    or a not-a-number component, or have fewer components than the table's longest usable one.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    chosen = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), *others)
    chosen = chosen.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
    width = chosen.agg(F.max(F.size("vector"))).first()[0] or 0
    return chosen.where(F.size("vector") == width)


def meet_in_cells(
    rows: DataFrame,
    queries: DataFrame,
    sizes: tuple[int, int],
    function: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``function(rows, queries)`` to each cell; it returns columns of equal length.

    ``rows`` and ``queries`` both have a column ``vec_id`` and about as many rows as ``sizes`` says.
    Rows of one id always share a cell.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    n_rows, n_queries = sizes
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(n_rows / ROWS_PER_CELL), min(2 * cores, math.ceil(n_rows / LEAST_ROWS_PER_CELL)), 1)
    chunks = max(math.ceil(n_queries / QUERIES_PER_CELL), 1)

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts))

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = rows.select("*", dealt(blocks).alias("_block"), each(chunks).alias("_chunk"))
    # Fresh column names keep the two sides apart where both stem from one table.
    fresh = [F.col(name).alias(name) for name in queries.columns]
    right = queries.select(*fresh, dealt(chunks).alias("_chunk"), each(blocks).alias("_block"))
    cell = (F.col("_block") * chunks + F.col("_chunk")).alias("_cell")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return arrow.empty_table()
        found = function(left, right)
        return pa.Table.from_arrays([pa.array(found[f.name], f.type) for f in arrow], schema=arrow)

    return left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(run, schema)


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """A column of equally long lists as a matrix, one row per list."""
    lists = table.column(column).combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def one_per_id(table: pa.Table) -> pa.Table:
    """The rows in order of ``vec_id``; of rows with the same id, the one with the least vector."""
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*matrix(table).T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return table.take(order)
