"""Running sums over long histories of few keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, keys: Sequence[str], at: str, bucket: Column, sums: Mapping[str, Column],
                 inclusive: bool = False) -> DataFrame:
    """Add to every row, for each of ``sums``, its total over the earlier rows with the same keys.

    Earlier means a smaller ``at`` (a whole number); ``inclusive`` adds the rows with an equal one, the row
    itself among them. ``bucket`` grows with ``at`` and cuts a key's
    history into pieces, such as days: only their totals are summed along the whole history, so
    a key that holds a large part of all rows is spread over as many tasks as it has
    pieces. Keys must not be null; a row without any earlier one gets 0.
    """
    cut = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_total_{n}") for n, c in sums.items()])
    carried = totals.select(*keys, "_bucket", *[F.sum(f"_total_{n}").over(before).alias(f"_carried_{n}") for n in sums])
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(at)
              .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    summed = cut.withColumns({f"_inside_{n}": F.sum(c).over(inside) for n, c in sums.items()})
    return summed.join(carried, [*keys, "_bucket"]).select(*rows.columns, *[
        (F.coalesce(f"_inside_{n}", F.lit(0)) + F.coalesce(f"_carried_{n}", F.lit(0))).alias(n) for n in sums])
