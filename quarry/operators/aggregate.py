"""Grouped and global aggregates.

All of them are single ``groupBy().agg()`` plans, so Spark aggregates partially on the map
side before the shuffle; a hot key therefore shuffles one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import pearson, share_pct, weighted_pearson


def count_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any listed column (``any_na``) and all rows (``total_rows``)."""
    any_null = F.lit(False)
    for name in columns:
        any_null = any_null | F.col(name).isNull()
    return df.agg(
        F.count_if(any_null).cast("long").alias("any_na"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
    )


def count_equal(column: Column, values: dict[str, str]) -> list[Column]:
    """One count per listed value (exact match); other values and NULL count nowhere."""
    return [F.count_if(column == F.lit(v)).cast("long").alias(name) for name, v in values.items()]


def with_total_share(df: DataFrame, key: str, count_name: str, share_name: str = "share_pct",
                     places: int = 1, weight: str | None = None) -> DataFrame:
    """Count per ``key`` value plus a total row, with each count's share of all rows in percent.

    The output has ``key, is_total, <count_name>, <share_name>``; the total row has a NULL key,
    ``is_total`` true and a share of 100. ``weight`` names a column with the number of rows that each row stands for.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(key).agg(rows.cast("long").alias(count_name))
    # The total is one number, used as a literal in every group's share. Counting rows reads no
    # column, so for a stored table it needs only the files' footers.
    total = (df.agg(rows).first()[0] or 0) if weight else df.count()
    groups = counts.select(F.col(key), F.lit(False).alias("is_total"), F.col(count_name))
    total_row = counts.sparkSession.range(1).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key), F.lit(True).alias("is_total"),
        F.lit(total).cast("long").alias(count_name))
    return groups.unionByName(total_row).select(
        key, "is_total", count_name, share_pct(F.col(count_name), F.lit(total), places).alias(share_name))


def pairwise_corr(df: DataFrame, measures: Sequence[tuple[str, str | Column]], places: int = 4,
                  weight: str | None = None) -> DataFrame:
    """Pearson correlation of every unordered pair of measures, in one pass over ``df``.

    ``measures`` is an ordered list of (name, column or column path). One output row per pair
    ``(var1, var2, corr)`` with var1 earlier in the list; each pair uses the rows where both are
    non-NULL, and an undefined correlation (under two rows, or a zero variance) is 0. ``weight`` names a
    column with the number of rows that each row stands for.
    """
    resolved = [(name, F.col(c) if isinstance(c, str) else c) for name, c in measures]
    if weight:  # weighted sums keep their precision when values lie around 0
        means = df.agg(*[F.avg(c) for _, c in resolved]).first()
        resolved = [(name, c.cast("double") - F.lit(float(mean or 0))) for (name, c), mean in zip(resolved, means)]

    def correlation(x: Column, y: Column) -> Column:
        return weighted_pearson(x, y, F.col(weight)) if weight else pearson(x, y)

    pairs = [(a, b) for i, a in enumerate(resolved) for b in resolved[i + 1:]]
    aggs = [
        F.coalesce(F.round(correlation(xa, xb), places), F.lit(0.0)).alias(f"_c{i}")
        for i, ((_, xa), (_, xb)) in enumerate(pairs)
    ]
    rows = F.array(*[
        F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"), F.col(f"_c{i}").alias("corr"))
        for i, ((a, _), (b, _)) in enumerate(pairs)
    ])
    return df.agg(*aggs).select(F.inline(rows))
