"""Reusable expressions for data quality checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, count, when


def active_flag_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true, in argument order."""
    # Unlike array_compact, array_remove supports codegen, so the conditions avoid interpreted evaluation.
    return array_remove(
        array(
            *(
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct `value`, counting null as a value."""
    return ~F.min(value).eqNullSafe(F.max(value)) | count(value).between(
        1, count("*") - 1
    )
