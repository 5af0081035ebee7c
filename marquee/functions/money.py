"""Short money labels such as ``$1.5M`` or ``$250K``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(c: Column | str) -> Column:
    """Label an amount: from 1,000,000 up, millions with one decimal and ``M``;
    below that, negatives included, whole thousands and ``K``.

    Exact halves round to the even digit (``bround``) before formatting.
    NULL gives NULL.
    """
    x = (F.col(c) if isinstance(c, str) else c).cast("decimal(38,6)")
    millions = F.bround(x / F.lit(1_000_000), 1).cast("decimal(38,1)")
    thousands = F.bround(x / F.lit(1_000), 0).cast("decimal(38,0)")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x >= 1_000_000, F.concat(F.lit("$"), millions.cast("string"), F.lit("M")))
        .otherwise(F.concat(F.lit("$"), thousands.cast("string"), F.lit("K")))
    )
