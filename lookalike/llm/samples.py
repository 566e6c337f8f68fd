"""Choosing the rows that models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRAIN = 1 << 30


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id's text. A null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def share_hash(key: str) -> Column:
    """A hash of ``key`` to compare with :func:`share_limit`."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_GRAIN))


def share_limit(size: int, total: int) -> int:
    """The limit below which about ``size`` of ``total`` hashes lie; all of them if there are no more."""
    return _GRAIN if total <= size else int(_GRAIN * size / total)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``; all rows if there are no more than that.

    The choice depends on the rows alone, so a repeated run learns from the same ones.
    """
    total = rows.select(key).count()
    if total <= size:
        return rows
    return rows.where(share_hash(key) < share_limit(size, total))
