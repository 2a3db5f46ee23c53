"""Repeatable train/test split keyed on row values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Resolution of the split: the share is applied to hash buckets 0..SPLIT_BUCKETS-1.
SPLIT_BUCKETS = 10_000


def train_flag(columns: Sequence[str], train_share: float = 0.7, salt: str = "split") -> Column:
    """True for training rows.

    The side is a function of the row's values only (a 64-bit hash), so it does
    not depend on partitioning, ordering or the run, and identical rows always
    fall on the same side.
    """
    h = F.xxhash64(F.lit(salt), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(SPLIT_BUCKETS)) < F.lit(int(round(train_share * SPLIT_BUCKETS)))


def keyed_split(
    df: DataFrame, train_share: float = 0.7, columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(train, test) halves of ``df`` by :func:`train_flag`."""
    flag = train_flag(columns or df.columns, train_share)
    return df.where(flag), df.where(~flag)
