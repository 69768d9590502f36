"""Comma-separated id lists, as the raw tables store them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nonempty_tokens(text: Column) -> Column:
    """Split a comma list and drop empty tokens: ``'10,,20,'`` -> ``['10', '20']``."""
    return F.filter(F.split(text, ","), lambda t: t != "")


def id_array(text: Column) -> Column:
    """Comma list -> ``array<bigint>``, skipping tokens that are empty or not integers.

    Positions in the result are positions among the kept tokens, which is how
    ranks are counted in a ranked list.
    """
    return F.filter(F.transform(nonempty_tokens(text), lambda t: t.try_cast("bigint")),
                    lambda x: x.isNotNull())


def strict_id_array(text: Column) -> Column:
    """Comma list -> ``array<bigint>`` that keeps a NULL element for every bad token.

    Empty tokens are dropped. A caller checks ``array_contains(arr, NULL)``
    style conditions (see :func:`has_bad_token`) to quarantine the row.
    """
    return F.transform(nonempty_tokens(text), lambda t: t.try_cast("bigint"))


def has_bad_token(arr: Column) -> Column:
    """True when an array built by :func:`strict_id_array` holds an unparsable token."""
    return F.exists(arr, lambda x: x.isNull())
