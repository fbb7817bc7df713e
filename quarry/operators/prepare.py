"""Feature preparation: scaling, filling, sampling and splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.draws import uniform_draw


def scale_and_fill(df: DataFrame, column: str, places: int = 3, mean_places: int = 1,
                   flag: str | None = None) -> DataFrame:
    """Min-max scale ``column`` with whole-table statistics and fill its NULLs.

    ``lo``, ``hi`` and the mean rounded to ``mean_places`` come from all non-NULL values; a value
    becomes ``round((x - lo) / (hi - lo), places)`` and a NULL takes the scaled mean. When
    ``hi == lo`` (or nothing is non-NULL) the result is NULL. ``flag`` names a 0/1 column set to
    1 where the input was NULL.
    """
    # One aggregate over the whole table; its three numbers become literals of the scaling.
    lo, hi, mean = df.agg(
        F.min(column).cast("double"), F.max(column).cast("double"), F.round(F.avg(column), mean_places),
    ).first()
    source = F.col(column).cast("double")
    if lo is None or hi is None or hi == lo:
        scaled = F.lit(None).cast("double")
    else:
        value = F.coalesce(source, F.lit(mean).cast("double"))
        scaled = F.round((value - F.lit(lo)) / F.lit(hi - lo), places)
    out = df
    if flag:
        out = out.withColumn(flag, F.when(F.col(column).isNull(), 1).otherwise(0).cast("long"))
    return out.withColumn(column, scaled)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: list[Column] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its values and ``seed``.

    Reruns and repartitioning keep the same rows. ``key`` restricts the hash to some columns
    (all columns by default).
    """
    values = key if key is not None else [F.col(c) for c in df.columns]
    return df.where(uniform_draw(seed, *values) < F.lit(float(fraction)))


def split_by_draw(df: DataFrame, seed: int, train_fraction: float = 0.8, key: list[Column] | None = None,
                  draw: str = "sample_num", side: str = "split") -> DataFrame:
    """Add a repeatable draw in [0, 1) and ``split`` = 'train' below ``train_fraction``, else 'test'."""
    values = key if key is not None else [F.col(c) for c in df.columns]
    out = df.withColumn(draw, uniform_draw(seed, *values))
    return out.withColumn(side, F.when(F.col(draw) < F.lit(float(train_fraction)), "train").otherwise("test"))


def split_by_modulo(df: DataFrame, number: str, modulus: int = 10, train_below: int = 8,
                    side: str = "split") -> DataFrame:
    """'train' where ``number % modulus < train_below``, else 'test'."""
    return df.withColumn(
        side, F.when(F.pmod(F.col(number), F.lit(modulus)) < train_below, "train").otherwise("test")
    )
