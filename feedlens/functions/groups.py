"""Groups of users by a profile attribute, as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def profile_groups(*attributes: str) -> Column:
    """An array of ``attribute, grp`` for the attributes of a profile row; ``grp`` is NULL where it is not known.

    Ages form decades (``20`` is 20 to 29), countries are taken in lower case without outer spaces.
    """
    special = {
        "age": (F.floor(F.col("age") / 10) * 10).cast("string"),
        "country": F.lower(F.btrim("country")),
    }
    return F.array(*[
        F.struct(F.lit(a).alias("attribute"), special.get(a, F.col(a).cast("string")).alias("grp")) for a in attributes])
