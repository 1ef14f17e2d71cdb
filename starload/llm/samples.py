"""Bounded samples of labelled rows on which classifiers are fitted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, at most 5% more, chosen by a hash of ``key``: the same ones on every run.

    All rows if there are no more than ``most``.
    """
    total = rows.count()
    if total <= most:
        return rows
    share = math.floor((1 << 30) * most / total)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < share).limit(math.ceil(1.05 * most))
