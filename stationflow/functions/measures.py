"""Column expressions for the text measures of a reading.

Readings arrive as text exactly as the observation site shows them.  A value
is a number only when its whole text is a plain decimal; site marks such as a
trailing ``" )"`` (quasi value), ``" ]"`` (incomplete), ``"///"``, ``"×"`` or
``"--"`` make it unusable.  Means are computed on exact decimals and rounded
half away from zero, so results do not depend on summation order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Station-day grain of every daily roll-up.
KEYS = ["input_date", "province_code", "city_code"]

# The eight numeric measures of a 10-minute reading, in table order.
MEASURES = [
    "pressure_local_hpa",
    "pressure_sea_hpa",
    "precipitation_mm",
    "air_temperature_c",
    "humidity_pct",
    "wind_speed_avg_ms",
    "wind_speed_max_ms",
    "daylight_min",
]

# The two direction columns: mean wind and gust.
DIRECTIONS = ["wind_direction_avg", "wind_direction_max"]

# Optional minus, digits, optional point followed by digits; nothing else.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Values are summed exactly in two parts.  Ordinary ones, with up to five digits before the point and three after it, fit
# a decimal whose sum is kept in a machine word.  All others, rare on the site, have sums of 38 digits, 12 after the point.
ORDINARY_DECIMAL = r"^-?[0-9]{1,5}(\.[0-9]{1,3})?\z"
ORDINARY, WIDE, WIDE_PLACES = "decimal(8,3)", "decimal(34,12)", 12


def is_plain_decimal(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(PLAIN_DECIMAL)


def exact_value(c: Column | str) -> Column:
    """The measure as an exact decimal if its text is an ordinary number, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ORDINARY_DECIMAL), col.try_cast(ORDINARY))


def wide_value(c: Column | str) -> Column:
    """The measure as a wide decimal, cut off after its last place, if its text is any other plain decimal, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    point = F.instr(col, ".")
    cut = F.when(point > 0, F.substring(col, F.lit(1), point + WIDE_PLACES)).otherwise(col)
    # Marks are mostly shorter than the shortest such number.
    return F.when((F.octet_length(col) > 5) & ~col.rlike(ORDINARY_DECIMAL) & is_plain_decimal(col), cut.try_cast(WIDE))


def out_of_range(c: Column | str) -> Column:
    """True for a plain decimal with more digits than exact sums hold."""
    col = F.col(c) if isinstance(c, str) else c
    places = F.length(F.substring_index(col, ".", -1))
    return is_plain_decimal(col) & F.coalesce(exact_value(col), wide_value(col)).isNull() | (
        is_plain_decimal(col) & col.contains(".") & (places > WIDE_PLACES))


def number(c: Column | str) -> Column:
    """The measure as a double, NULL unless its whole text is a plain decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_plain_decimal(col), col.try_cast("double"))


def exact_total(column: str) -> Column:
    """The whole sum of a measure from the aggregates of :func:`exact_mean_aggs`."""
    ordinary = F.col(f"__s_{column}").cast("decimal(36,12)")
    wide = F.col(f"__r_{column}").try_cast("decimal(36,12)")
    return F.when(wide.isNull(), ordinary).when(ordinary.isNull(), wide).otherwise((ordinary + wide).try_cast("decimal(36,12)"))


def round_half_away(total: Column, n: Column, digits: int = 2) -> Column:
    """Round ``total / n`` half away from zero, exactly, from an exact decimal sum.

    The result is the number of whole steps of ``n / 10**digits`` in ``total`` plus half a step.  All of this is done in
    decimals that hold every digit, so nothing is rounded in binary before the end.  NULL when ``n`` is 0 or NULL.
    """
    count = F.nullif(n, F.lit(0)).cast("decimal(18,0)")
    step = count * F.lit(Decimal(1).scaleb(-digits))
    raised = F.abs(total) + count * F.lit(Decimal(5).scaleb(-digits - 1))
    steps = ((raised - raised % step) / step).cast("decimal(36,0)")
    return (F.when(total < 0, -steps).otherwise(steps) / 10**digits).cast("double")


def parsed(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys`` and both parts of each measure of ``columns`` as exact decimals (NULL unless a plain decimal).

    Parsing once in a projection before the aggregation keeps each value's
    pattern match and cast to a single evaluation, however many aggregates use it.
    """
    return df.select(*keys, *[exact_value(c).alias(c) for c in columns], *[wide_value(c).alias(f"__wide_{c}") for c in columns])


def exact_mean_aggs(columns: list[str]) -> list[Column]:
    """Aggregates for exact means over parsed columns: both parts of the sum, and a count, per column."""
    return [a for c in columns for a in (F.sum(c).alias(f"__s_{c}"), F.sum(f"__wide_{c}").alias(f"__r_{c}"),
                                         F.count(F.coalesce(c, f"__wide_{c}")).alias(f"__n_{c}"))]


def merged_mean_aggs(columns: list[str]) -> list[Column]:
    """The same aggregates over rows that already hold them."""
    return [F.sum(f"{part}{c}").alias(f"{part}{c}") for c in columns for part in ("__s_", "__r_", "__n_")]


def exact_mean_columns(columns: list[str], digits: int = 2) -> list[Column]:
    """Rounded means from the aggregates of :func:`exact_mean_aggs`."""
    return [round_half_away(exact_total(c), F.col(f"__n_{c}"), digits).alias(c) for c in columns]
