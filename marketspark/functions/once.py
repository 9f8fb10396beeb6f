"""Working out a value once where an expression uses it several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once for each row.

    Spark copies a column expression to every place that names it, and JSON
    would be parsed anew at each.  The variable of a one-element ``transform``
    is not copied.
    """
    return F.transform(F.array(value), use)[0]
