"""Expressions about keys: when a record names a park, week starts, folded spellings."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def names_key(col: str | Column, null_values: Iterable[str] = ()) -> Column:
    """True when the key is present: not NULL, not the empty string, not a marker.

    Comparison is exact: ``' '`` and ``'NA'`` are keys unless listed in ``null_values``.
    Parquet keeps ``''`` while CSV reads it as NULL, so both are tested.
    """
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull() & (c != F.lit(""))
    markers = list(null_values)
    if markers:
        cond = cond & ~c.isin(markers)
    return cond


def names_park(null_values: Iterable[str] = ()) -> Column:
    """A treatment record names a park when ``park_name`` is present."""
    return names_key("park_name", null_values)


def valid_dbh(col: str = "dbh_cm") -> Column:
    """A trunk diameter is usable when it is known and in (0, 300] cm."""
    c = F.col(col)
    return c.isNotNull() & (c > 0) & (c <= 300)


def utc_date(col: str | Column) -> Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86_400)).cast("int"))


def week_start(col: str | Column) -> Column:
    """Monday (UTC date) of the week holding the timestamp."""
    day = utc_date(col)
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def utc_year(col: str | Column) -> Column:
    """Calendar year (UTC) of a timestamp."""
    return F.year(utc_date(col))


def _make_folder():
    """The folding function, built as a closure so Spark ships it to workers by value."""
    spaces = re.compile(r"\s+")

    def fold(name):
        decomposed = unicodedata.normalize("NFKD", name)
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return spaces.sub(" ", stripped.casefold()).strip()

    return fold


_fold = _make_folder()


def fold_text(name: str | None) -> str | None:
    """Folded spelling: compatibility decomposition, marks dropped, case folded, spaces squeezed."""
    return None if name is None else _fold(name)


def _make_fold_udf():
    fold = _fold

    def fold_batch(names: pd.Series) -> pd.Series:
        return names.map(fold, na_action="ignore")

    return F.pandas_udf(fold_batch, T.StringType())


_fold_udf = _make_fold_udf()


def folded_name(col: str | Column) -> Column:
    """Folded form of a name, for matching spellings that differ in case, accents or spacing.

    Spark has no Unicode normalisation function, so this one step runs as an Arrow-batched
    pandas UDF. Callers apply it to distinct names, not to every record.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _fold_udf(c)
