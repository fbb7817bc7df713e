"""Wide-column user data held as a table of cells.

A cell is ``(row_key, family, qualifier, version, value)``. The nested view groups a row's
cells by family, then by qualifier (byte order), with versions newest first, which is the
shape position-based readers expect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import utf8_text

CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")
COORDINATE = ("row_key", "family", "qualifier", "version")


def cells_from_columns(df: DataFrame, row_key: Column, family: str, version: Column,
                       values: dict[str, Column]) -> DataFrame:
    """One cell per (row, qualifier) from the listed value columns; NULL values give no cell."""
    per_qualifier = F.array(*[
        F.struct(F.lit(q).alias("qualifier"), v.cast("binary").alias("value")) for q, v in values.items()
    ])
    exploded = df.select(
        row_key.alias("row_key"), F.lit(family).alias("family"), version.alias("version"),
        F.explode(per_qualifier).alias("_cell"),
    )
    return exploded.select(
        "row_key", "family", F.col("_cell.qualifier").alias("qualifier"), "version",
        F.col("_cell.value").alias("value"),
    ).where(F.col("value").isNotNull())


def collapse_coordinates(cells: DataFrame, expected: int = 0, cells_per_task: int = 500_000) -> DataFrame:
    """One cell per coordinate; where several share one, the least value in byte order wins.

    Finding the least bytes sorts the cells of a task. So they are dealt out first, over as many tasks as
    the ``expected`` number of cells needs, and what a task sorts does not grow with the table.
    """
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, -(-expected // cells_per_task))
    return cells.repartition(tasks, "row_key", "qualifier", "version").groupBy(*COORDINATE).agg(F.min("value").alias("value")).select(*CELL_COLUMNS)


def upsert_cells(store: DataFrame, batch: DataFrame) -> DataFrame:
    """The store after merging ``batch``: batch values replace store values at equal coordinates.

    Store cells whose coordinate the batch holds are dropped by an anti join, then the batch is
    appended. A batch small next to the store is broadcast, so the store is not shuffled; a
    large one is joined by shuffle on the coordinate, which has no hot keys. Applying a batch
    twice gives the same store. The batch holds one cell per coordinate.
    """
    kept = store.select(*CELL_COLUMNS).join(batch.select(*COORDINATE), list(COORDINATE), "left_anti")
    return kept.unionByName(batch.select(*CELL_COLUMNS))


def nest_cells(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per row key; each family is ``struct<column: array<struct<name, cell: array<...>>>>``.

    Versions are gathered per (row, family, qualifier) and columns per (row, family), so a
    group holds one user's cells, never a whole table.
    """
    per_column = cells.groupBy("row_key", "family", "qualifier").agg(
        F.sort_array(F.collect_list(F.struct(F.col("version"), F.col("value"))), asc=False).alias("cell")
    )
    per_family = per_column.groupBy("row_key", "family").agg(
        F.sort_array(F.collect_list(F.struct(F.col("qualifier").alias("name"), F.col("cell")))).alias("column")
    )
    nested = per_family.groupBy("row_key").pivot("family", list(families)).agg(
        F.first(F.struct(F.col("column"))))
    return nested.select("row_key", *[F.col(f"`{fam}`").alias(fam) for fam in families])


def cell_at(nested_family: Column, column_pos: int, cell_pos: int) -> Column:
    """Value at ``column[column_pos].cell[cell_pos]``; NULL when absent or out of range."""
    column = F.get(nested_family["column"], F.lit(column_pos))
    return F.get(column["cell"], F.lit(cell_pos))["value"]


def latest_values(cells: DataFrame, columns: dict[str, tuple[str, str]], decode: bool = True) -> DataFrame:
    """One row per row key with the newest value of each (family, qualifier) as a flat column.

    ``columns`` maps output name to (family, qualifier). A key gets a row when it has any
    cell; a qualifier it lacks gives NULL. Values are decoded as UTF-8 (invalid bytes give NULL).
    """
    aggs = []
    for name, (family, qualifier) in columns.items():
        hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
        newest = F.max_by(F.col("value"), F.when(hit, F.col("version")))
        aggs.append((utf8_text(newest) if decode else newest).alias(name))
    return cells.groupBy("row_key").agg(*aggs)
