"""Running totals over a whole table without a window that covers it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.config import checkpointed


def running_totals(df: DataFrame, order: str, totals: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """Add, for each `column: name` of `totals`, the sum of the column over the rows before in `order`.

    `order` holds distinct values within each combination of `by`. Rows are range-partitioned; each part
    counts from zero, and then takes on the sums of the parts before it, of which there is one row each.
    """
    part = "_part"
    placed = checkpointed(df.repartitionByRange(*by, order).withColumn(part, F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*by, part).agg(*[F.sum(c).alias(name) for c, name in totals.items()])
    offsets = parts.select(*by, part, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}") for name in totals.values()])
    inside = Window.partitionBy(*by, part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumns({name: F.coalesce(F.sum(c).over(inside), F.lit(0)) for c, name in totals.items()})
    return within.join(offsets, [*by, part]).select(
        *df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals.values()])
