"""String helpers: padding removal, the holder's full name, NULL-aware row equality."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def rtrim_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Remove trailing spaces from every string column (fixed-width source padding)."""
    skip = set(exclude)
    return df.select(*[
        F.rtrim(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in skip else F.col(f.name)
        for f in df.schema.fields
    ])


def full_name(last, first, patronymic) -> Column:
    """Last, first and patronymic joined by single spaces, NULL parts as empty text,
    trailing spaces removed: ('A', NULL, 'C') gives 'A  C' and ('A', 'B', NULL) gives 'A B'."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (last, first, patronymic)]
    return F.rtrim(F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2]))


def null_safe_equal(left: str, right: str, columns: Iterable[str]) -> Column:
    """All listed columns equal between two aliased sides, NULL equal to NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond
