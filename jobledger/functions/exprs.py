"""Helpers for expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_evaluated_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add column ``name`` = ``expr``, computed exactly once per row.

    The optimizer pushes a filter below the projection that computes the columns it
    tests, copying their expressions into the filter.  For a JSON parse that means
    parsing again for every field a later filter or join touches (a join adds an
    inferred not-null filter on its keys).  A generator's output cannot be pushed
    through, so producing the value with a one-element ``explode`` keeps the parse a
    single step; the row count is unchanged.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def one_json_object(text: Column, schema: T.StructType) -> Column:
    """``text`` as a struct, or null unless it is exactly one standard JSON object.

    ``from_json`` alone stops reading after the first object and accepts single quotes.
    Inside a list, anything that follows the object breaks the list or adds an element.
    The parsed list is bound to a lambda's variable, so both tests read one parse.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    single = F.get(F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)
    return F.when(F.trim(text).startswith("{"), single)
