"""Labels the hub analyses attach to summary rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route type code -> mode label used throughout the hub analyses; every other
# code (metro, cable car, extended codes) has no label.
MODE_LABELS = {0: "Tram", 2: "Rail", 3: "Bus", 4: "Ferry"}


def mode_label(route_type: Column | str) -> Column:
    """Mode label of a route type, null for codes without one."""
    rt = F.col(route_type) if isinstance(route_type, str) else route_type
    expr = None
    for code, label in MODE_LABELS.items():
        expr = (F.when(rt == code, F.lit(label)) if expr is None else expr.when(rt == code, F.lit(label)))
    return expr.otherwise(F.lit(None).cast("string"))


def day_type(weekday: Column | str) -> Column:
    """``Weekday`` when the weekday flag is 1, else ``Weekend``.

    A row flagged for both weekdays and weekends therefore counts as Weekday
    only, and one flagged for neither counts as Weekend.
    """
    wd = F.col(weekday) if isinstance(weekday, str) else weekday
    return F.when(wd == 1, F.lit("Weekday")).otherwise(F.lit("Weekend"))


def mode_combination(modes: Column) -> Column:
    """``'<mode> Only'`` for one distinct mode, else the sorted modes joined by ``' + '``."""
    s = F.array_sort(F.array_distinct(modes))
    return F.when(F.size(s) == 1, F.concat(s[0], F.lit(" Only"))).otherwise(F.array_join(s, " + "))
