"""Optimization barrier that prevents repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_opaque_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent the optimizer from inlining its expression.

    Catalyst would otherwise copy the expression into every filter and projection that references it. A generator
    acts as an optimization barrier, even if it yields only one row.
    """
    return df.withColumn(name, expr).withColumn(name, F.expr(f"explode(array({name}))"))
