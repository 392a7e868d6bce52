"""Evaluate a column once and reuse it inside an expression."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, computed once per row.

    Python reuse of a Column copies its whole expression into the plan; a
    lambda variable is a reference instead, so long chains such as text
    cleaning are not evaluated again for every use.
    """
    return F.get(F.transform(F.array(value), body), 0)
