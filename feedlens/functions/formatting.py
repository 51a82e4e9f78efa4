"""Number formats used in digests and alert texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(ratio: Column) -> Column:
    """A ratio as a percentage with two decimals and a trailing '%', e.g. '18.25%'.

    ``format_string`` rounds half up, as a report reader expects.
    """
    return F.when(ratio.isNotNull(), F.format_string("%.2f%%", ratio * 100.0))


def two_decimals(value: Column) -> Column:
    return F.when(value.isNotNull(), F.format_string("%.2f", value))
