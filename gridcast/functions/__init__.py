"""Column expressions. All are native, so they stay inside whole-stage code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Accept a column or its name."""
    return F.col(column) if isinstance(column, str) else column


def prevent_inlining(column: Column) -> Column:
    """Pin a costly expression, which Catalyst would copy into every filter that tests it."""
    return F.explode(F.array(column))
