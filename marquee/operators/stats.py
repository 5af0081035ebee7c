"""Profiles and statistics: inventories, missing values, summaries with exact
or approximate quartiles, histograms, kernel density and correlations.

Everything runs as distributed aggregations.  Only bounded results reach the
driver: one row per column, or at most ``buckets`` rows per quantile target
during exact selection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, TimestampNTZType, TimestampType

from marquee.functions.values import is_number


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each table: ``fileName, fileCount, noOfColumns``.

    Each count is one aggregation over its table; the union is tiny.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("int").alias("fileCount")).select(
            F.lit(name).alias("fileName"), "fileCount", F.lit(len(df.columns)).cast("int").alias("noOfColumns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_SKIPPED_TYPES = (BooleanType, TimestampType, TimestampNTZType)


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing cells per column: NULL anywhere, NaN in float and double columns.

    Boolean and timestamp columns are skipped.  One aggregation computes every
    count; the single result row is unpivoted to ``table_name, column_name,
    missing``.
    """
    counts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, _SKIPPED_TYPES):
            continue
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (FloatType, DoubleType)):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).cast("bigint").alias(field.name))
    wide = df.agg(*counts)
    return wide.unpivot([], wide.columns, "column_name", "missing").select(
        F.lit(table_name).alias("table_name"), "column_name", "missing"
    )


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value`` rows of the counted values (neither NULL nor NaN)."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    long = wide.unpivot([], list(cols), "column_name", "value")
    return long.where(is_number("value"))


def _basic_bounds(values: DataFrame) -> dict[str, tuple[int, float | None, float | None]]:
    rows = values.groupBy("column_name").agg(F.count("*").alias("n"), F.min("value"), F.max("value")).collect()
    return {r[0]: (r[1], r[2], r[3]) for r in rows}


def _finite_ends(values: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, int, float | None, float | None]]:
    """Per column: values at minus and at plus infinity, and the least and largest finite value."""
    v, inf = F.col("value"), F.lit(math.inf)
    finite = F.when(F.abs(v) < inf, v)
    rows = values.where(F.col("column_name").isin(list(columns))).groupBy("column_name")
    found = rows.agg(F.count_if(v == -inf), F.count_if(v == inf), F.min(finite), F.max(finite)).collect()
    return {r[0]: (r[1], r[2], r[3], r[4]) for r in found}


def _range_number(lo: float, hi: float, buckets: int) -> Column:
    """Which of ``buckets`` equal ranges of ``lo`` to ``hi`` a value lies in, from 0 on."""
    # Powers of two keep the width of very wide and very narrow intervals a normal number.
    scale = 0.25 if math.isinf(hi - lo) else 2.0**600 if hi - lo < 1e-290 else 1.0
    width = (hi * scale - lo * scale) / buckets
    place = F.floor((F.col("value") * F.lit(scale) - F.lit(lo * scale)) / F.lit(width))
    return F.least(place, F.lit(buckets - 1)).cast("int")


def order_statistics(
    values: DataFrame,
    targets: Mapping[str, Sequence[int]],
    bounds: Mapping[str, tuple[int, float | None, float | None]],
    buckets: int = 4096,
) -> dict[tuple[str, int], float]:
    """Exact k-th smallest values (1-based ranks) of ``column_name, value`` rows.

    Each pass splits every open interval into ``buckets`` equal ranges and
    counts values per range in one aggregation; at most ``buckets`` counts per
    target come back, never the values.  The least and largest value of the range
    that holds the wanted rank are the next interval, until they are equal.  The
    ends of an interval always fall into different ranges, so each pass narrows it.
    """
    result: dict[tuple[str, int], float] = {}
    state: dict[tuple[str, int], tuple[float, float, int]] = {}  # interval, and values below it
    wild = [c for c in targets if any(math.isinf(x) for x in bounds[c][1:])]
    ends = _finite_ends(values, wild) if wild else {}
    for c, ranks in targets.items():
        n = bounds[c][0]
        low, high, lo, hi = ends.get(c, (0, 0, *bounds[c][1:]))
        for r in ranks:
            if not 1 <= r <= n:
                raise ValueError(f"rank {r} outside 1..{n} for {c}")
            if low < r <= n - high:
                state[(c, r)] = (lo, hi, low)
            else:
                result[(c, r)] = -math.inf if r <= low else math.inf
    while True:
        result.update({key: lo for key, (lo, hi, _) in state.items() if lo == hi})
        state = {key: s for key, s in state.items() if s[0] != s[1]}
        if not state:
            return result
        ids = {interval: i for i, interval in enumerate(sorted({(c, lo, hi) for (c, _), (lo, hi, _) in state.items()}))}
        entries = [
            F.when(
                (F.col("column_name") == c) & F.col("value").between(lo, hi),
                F.struct(F.lit(i).alias("interval"), _range_number(lo, hi, buckets).alias("range")),
            )
            for (c, lo, hi), i in ids.items()
        ]
        hits = values.select("value", F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
        counts = hits.groupBy("e.interval", "e.range").agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
        ranges: dict[int, list] = {}
        for r in counts.collect():
            ranges.setdefault(r["interval"], []).append((r["range"], r["n"], r["lo"], r["hi"]))
        for (c, rank), (lo, hi, below) in state.items():
            for _, n, first, last in sorted(ranges[ids[(c, lo, hi)]]):
                if below + n >= rank:
                    state[(c, rank)] = (first, last, below)
                    break
                below += n


def _exact_rank(n: int, q_num: int, q_den: int) -> int:
    """Smallest rank r with r/n >= q, for q = q_num/q_den."""
    return max(1, (n * q_num + q_den - 1) // q_den)


SUMMARY_COLUMNS = ("runtime", "budget", "revenue", "vote_average", "vote_count", "popularity")


def numeric_summary(df: DataFrame, cols: Sequence[str] = SUMMARY_COLUMNS, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, min, lower and upper quartile and max per column, as doubles.

    Counted values are neither NULL nor NaN.  Exact quartiles are data values:
    the smallest v with at least 25% (75%) of values at most v.  The
    approximate form uses ``percentile_approx`` with rank error at most
    ``count / accuracy``.
    """
    spark = df.sparkSession
    values = _long_values(df, cols)
    if exact:
        values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if exact:
            bounds = _basic_bounds(values)
            targets = {c: (_exact_rank(b[0], 1, 4), _exact_rank(b[0], 3, 4)) for c, b in bounds.items() if b[0] > 0}
            stats = order_statistics(values, targets, bounds)
            rows = []
            for c in cols:
                n, lo, hi = bounds.get(c, (0, None, None))
                if n:
                    rows.append((c, n, lo, stats[(c, targets[c][0])], stats[(c, targets[c][1])], hi))
                else:
                    rows.append((c, 0, None, None, None, None))
            return spark.createDataFrame(
                rows, "column_name string, count bigint, min double, p25 double, p75 double, max double"
            )
        agg = values.groupBy("column_name").agg(
            F.count("*").alias("count"),
            F.min("value").alias("min"),
            F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"),
            F.max("value").alias("max"),
        )
        names = spark.createDataFrame([(c,) for c in cols], "column_name string")
        return names.join(agg, "column_name", "left").select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            "min",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p75"),
            "max",
        )
    finally:
        if exact:
            values.unpersist()


def _finished(small: DataFrame) -> DataFrame:
    """A result of few rows, computed now, while its inputs are still cached."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)


HISTOGRAM_COLUMNS = ("runtime", "revenue", "vote_average", "vote_count")


def _interpolated_quartiles(n: int, stats: Mapping[tuple[str, int], float], c: str) -> tuple[float, float]:
    out = []
    for p in (0.25, 0.75):
        h = (n - 1) * p
        i = math.floor(h)
        lower = stats[(c, i + 1)]
        upper = stats[(c, min(i + 2, n))]
        out.append(lower + (h - i) * (upper - lower))
    return out[0], out[1]


def _quartile_ranks(n: int) -> list[int]:
    ranks = set()
    for p in (0.25, 0.75):
        i = math.floor((n - 1) * p)
        ranks.update({i + 1, min(i + 2, n)})
    return sorted(ranks)


def auto_bin_count(n: int, lo: float, hi: float, iqr: float) -> int:
    """Number of equal-width bins: the smaller of the Sturges width and the
    larger of the Freedman-Diaconis and half-square-root widths."""
    r = hi - lo
    if r == 0:
        return 1
    sturges = r / (math.log2(n) + 1)
    fd = 2 * iqr * n ** (-1 / 3)
    sqrt_rule = r / (2 * math.sqrt(n))
    w = min(sturges, max(fd, sqrt_rule))
    if w == 0:
        return 1
    return int(math.ceil(r / w))


def histogram(df: DataFrame, cols: Sequence[str] = HISTOGRAM_COLUMNS, bins: int | str = "auto") -> DataFrame:
    """Equal-width bin counts per column, empty bins included.

    Bin b of k covers [min + (b-1)R/k, min + bR/k); the last bin also holds
    the maximum.  Returns ``column_name, bin, lo, hi, count``; a column
    without values gives no rows.
    """
    spark = df.sparkSession
    values = _long_values(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = {c: b for c, b in _basic_bounds(values).items() if b[0] > 0}
        plan: dict[str, tuple[float, float, int]] = {}
        if bins == "auto":
            stats = order_statistics(values, {c: _quartile_ranks(b[0]) for c, b in bounds.items()}, bounds)
            for c, (n, lo, hi) in bounds.items():
                q1, q3 = _interpolated_quartiles(n, stats, c)
                plan[c] = (lo, hi, auto_bin_count(n, lo, hi, q3 - q1))
        else:
            plan = {c: (b[1], b[2], int(bins)) for c, b in bounds.items()}
        if not plan:
            return spark.createDataFrame([], "column_name string, bin int, lo double, hi double, count bigint")

        def edge(c: str, b: Column) -> Column:
            lo, hi, k = plan[c]
            return F.lit(lo) + (b - 1) * F.lit(hi - lo) / F.lit(k)

        bin_expr = None
        for c, (lo, hi, k) in plan.items():
            if hi == lo:
                b = F.lit(1)
            else:
                guess = F.least(F.floor((F.col("value") - F.lit(lo)) * F.lit(k) / F.lit(hi - lo)) + 1, F.lit(k))
                # Settle values that floating point puts on the wrong side of an edge.
                guess = F.when((guess > 1) & (F.col("value") < edge(c, guess)), guess - 1).otherwise(guess)
                b = F.when((guess < k) & (F.col("value") >= edge(c, guess + 1)), guess + 1).otherwise(guess)
            cond = F.col("column_name") == c
            bin_expr = F.when(cond, b) if bin_expr is None else bin_expr.when(cond, b)
        counts = values.where(F.col("column_name").isin(list(plan))).groupBy(
            "column_name", bin_expr.cast("int").alias("bin")
        ).count()
        grid = None
        for c, (lo, hi, k) in plan.items():
            part = spark.range(1, k + 1).select(
                F.lit(c).alias("column_name"),
                F.col("id").cast("int").alias("bin"),
                edge(c, F.col("id")).alias("lo"),
                edge(c, F.col("id") + 1).alias("hi"),
            )
            grid = part if grid is None else grid.unionByName(part)
        filled = grid.join(counts, ["column_name", "bin"], "left").select(
            "column_name", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
        )
        return _finished(filled)
    finally:
        values.unpersist()


def density(df: DataFrame, col: str = "runtime", points: int = 200, bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density over an even grid from min to max.

    Bandwidth is ``bandwidth`` when given, else Scott's rule, s * n^(-1/5).  Values are first counted per
    distinct value (combined map-side); each distinct value then emits its
    weighted kernel term for every grid point and the terms are summed per
    point, again combined map-side, so the shuffle carries at most ``points``
    rows per task.  No rows when n < 2 or s = 0.
    """
    spark = df.sparkSession
    v = F.col(col).cast("double")
    distinct = df.select(v.alias("v")).where(is_number("v")).groupBy("v").agg(F.count("*").alias("w"))
    distinct = distinct.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = distinct.agg(
            F.sum("w").alias("n"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
            (F.sum(F.col("w") * F.col("v")) / F.sum("w")).alias("mean"),
        ).first()
        n, lo, hi, m = first["n"] or 0, first["lo"], first["hi"], first["mean"]
        empty = spark.createDataFrame([], "x double, density double")
        if n < 2 or lo == hi:
            return empty
        ss = distinct.agg(F.sum(F.col("w") * (F.col("v") - F.lit(m)) ** 2).alias("ss")).first()["ss"]
        s = math.sqrt(ss / (n - 1))
        h = bandwidth if bandwidth is not None else s * n ** (-1 / 5)
        norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
        grid = distinct.select("v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
        x = F.lit(lo) + F.col("i") * F.lit(hi - lo) / F.lit(points - 1)
        term = F.col("w") * F.exp(F.lit(-0.5) * ((x - F.col("v")) / F.lit(h)) ** 2)
        sums = grid.groupBy("i").agg(F.sum(term).alias("total"))
        return _finished(sums.select(x.alias("x"), (F.col("total") * F.lit(norm)).alias("density")))
    finally:
        distinct.unpersist()


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over rows complete in all.

    Rows with a NULL or NaN in any column are dropped once for all pairs.
    r is the sample covariance over the product of sample standard
    deviations; NULL when a deviation is 0 or fewer than 2 rows remain.  Two
    passes of plain sums: the means, then the cross products of centred
    values, which keeps the sums accurate for large amounts.  Returns
    ``a, b, r``.
    """
    keep = F.lit(True)
    for c in cols:
        keep = keep & is_number(c)
    complete = df.where(keep).select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    complete = complete.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means = complete.agg(F.count("*").alias("n"), *[F.avg(f"c{i}").alias(f"m{i}") for i in range(len(cols))], *[(F.min(f"c{i}") < F.max(f"c{i}")).alias(f"v{i}") for i in range(len(cols))]).first()
        n = means["n"]
        centred = complete.select(*[(F.col(f"c{i}") - F.lit(means[f"m{i}"] or 0.0)).alias(f"d{i}") for i in range(len(cols))])
        pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
        sums = centred.agg(*[F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"s{i}_{j}") for i, j in pairs])
        entries = []
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                lo, hi = min(i, j), max(i, j)
                sxx, syy, sxy = F.col(f"s{i}_{i}"), F.col(f"s{j}_{j}"), F.col(f"s{lo}_{hi}")
                r = F.when(F.lit(bool(means[f"v{i}"] and means[f"v{j}"])) & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))
                entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
        return _finished(sums.select(F.explode(F.array(*entries)).alias("e")).select("e.a", "e.b", "e.r"))
    finally:
        complete.unpersist()


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pairs kept and Pearson r of two columns over rows where both are numbers."""
    kept = df.where(is_number(x) & is_number(y))
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.when(varies & (sx != 0) & (sy != 0), F.try_divide(F.covar_samp(x, y), sx * sy))
    return kept.agg(F.count("*").cast("bigint").alias("titles"), r.alias("r"))


def least_squares(df: DataFrame, target: str, terms: Sequence[str]) -> DataFrame:
    """``term, coefficient, titles, r_squared``: ``target`` by ordinary least squares as an
    intercept plus a coefficient times each of ``terms``; ``titles`` is the number of rows.

    The columns are centred and scaled first, so that products of large values keep their
    digits.  Only sums reach the driver.  Coefficients that the rows don't determine are NULL.
    """
    names = [*terms, target]
    rows = df.select([F.col(c).cast("double").alias(c) for c in names])
    first = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in names], *[F.stddev_pop(c).alias(f"spread_{c}") for c in names]).first()
    means, spreads = ([first[f"{kind}_{c}"] or 0.0 for c in names] for kind in ("mean", "spread"))
    unit = [(F.col(c) - mean) / (spread or 1.0) for c, mean, spread in zip(names, means, spreads)]
    places = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.agg(*[F.avg(unit[i] * unit[j]).alias(f"p{i}_{j}") for i, j in places]).first()
    products = np.zeros((len(names), len(names)))
    for i, j in places:
        products[i, j] = products[j, i] = sums[f"p{i}_{j}"] or 0.0
    inner, outer = products[:-1, :-1], products[:-1, -1]
    coefficients, fit = [None] * (len(terms) + 1), None
    if first["n"] > len(terms) and np.linalg.matrix_rank(inner, tol=1e-10, hermitian=True) == len(terms):
        scaled = np.linalg.solve(inner, outer)
        slopes = scaled * spreads[-1] / np.array(spreads[:-1])
        coefficients = [float(means[-1] - slopes @ np.array(means[:-1])), *map(float, slopes)]
        if spreads[-1]:
            fit = float(1 - (products[-1, -1] - 2 * scaled @ outer + scaled @ inner @ scaled) / products[-1, -1])
    out = [(term, coefficient, first["n"], fit) for term, coefficient in zip(["intercept", *terms], coefficients)]
    return df.sparkSession.createDataFrame(out, "term string, coefficient double, titles bigint, r_squared double")
