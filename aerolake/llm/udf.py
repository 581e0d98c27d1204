"""Turning per-slice numpy functions into column expressions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aerolake.llm.words import Slice, slices


def text_function(fn: Callable[[Slice], dict], returns: str) -> Callable[[Column], Column]:
    """A column function that gives a struct for each text.

    ``fn`` takes a slice of texts and returns one array for each field of the
    DDL schema ``returns``.  Only the text travels to Python; other columns stay
    in the JVM.  The result is marked as not to be computed again, so a filter
    on it doesn't run it twice.
    """
    kind = StructType.fromDDL(returns)
    arrow = to_arrow_type(kind)

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for s in slices(texts):
            made = fn(s)
            columns = [m if isinstance(m := made[f.name], pa.Array) else pa.array(m, type=f.type) for f in arrow]
            parts.append(pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], fields=list(arrow)))
        return pa.concat_arrays(parts) if parts else pa.array([], type=arrow)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returnType=kind).asNondeterministic()

