"""Money arithmetic that does not depend on partitioning.

Mart amounts are doubles holding two-decimal values.  Summing doubles gives
results that change with the order rows arrive in; summing them as decimals
and converting last gives the same total on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c) -> Column:
    """Exact sum of a two-decimal amount, returned as double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("decimal(18,2)")).cast("double")
