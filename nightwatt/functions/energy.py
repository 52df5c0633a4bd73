"""kWh formulas.

Both estimates are power times hours of darkness, rounded once to a whole number with
halves away from zero. Decimal arithmetic stays exact: dividing by the integer literal
1000 keeps a decimal type, while 1000.0 would turn the expression into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x) -> Column:
    """Nearest whole number, halves away from zero, as int (``round``, not ``bround``)."""
    return F.round(_col(x), 0).cast("int")


def rental_kwh(wattage="wattage", hours="monthly_darkness_hours", lights="fixed_mult") -> Column:
    """wattage x hours x lights / 1000, exact, rounded once. Any NULL factor gives NULL;
    zero and negative light counts are not guarded."""
    exact = (_col(wattage).cast("decimal(10,0)") * _col(hours)
             * _col(lights).cast("decimal(10,0)")) / F.lit(1000)
    return round_half_away(exact)


def street_kwh(kwh_hr="kwh_hr", wattage="wattage", hours="monthly_darkness_hours") -> Column:
    """The guarded streetlight estimate.

    A measured kWh-per-hour in (0, 1] wins and is computed in double precision;
    otherwise a positive wattage gives wattage x hours / 1000 in exact decimal;
    otherwise NULL. Zero or NULL kwh_hr means "not measured"; values above 1 are
    wattages keyed into the wrong field.
    """
    k, w, h = _col(kwh_hr), _col(wattage), _col(hours)
    from_rate = round_half_away(k * h.cast("double"))
    from_watts = round_half_away(w.cast("decimal(10,0)") * h / F.lit(1000))
    return (F.when((k > 0) & (k <= 1), from_rate)
            .when(w > 0, from_watts)
            .otherwise(F.lit(None).cast("int")))
