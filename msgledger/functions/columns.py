"""General helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json, lit, transform

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``expr`` once per row, however often ``func`` references it."""
    return transform(array(expr), func)[0]


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute an expensive expression.

    Spark pushes filters, including those inferred from joins, below a projection by inlining the
    projected expression. It cannot do that with the output of a generator.
    """
    return explode(array(expr))


def array_literal(values: list, data_type: str) -> Column:
    """Encode a nested list as one literal; ``lit`` would build an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)
