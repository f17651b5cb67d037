"""Column expressions that use only built-in Spark functions, so all processing stays in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return `value` as a Column, treating a string as a column name like Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value
