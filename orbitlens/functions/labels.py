"""Category labels of the catalogue, as column expressions.

Boundaries follow the published reports: a null magnitude is 'Dim', a null
diameter is 'Unknown', and the two size schemes disagree about 10 km.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of orbit_id -> orbit class category (case-sensitive, no trimming).
ORBIT_PREFIXES = (("M", "Main Belt"), ("O", "Outer Solar System"), ("I", "Inner Solar System"))


def magnitude_category(h: Column | str = "H", bright: float = 15.0, moderate: float = 20.0) -> Column:
    """'Very Bright' below 15, 'Moderately Bright' in [15, 20), else 'Dim' (null included)."""
    h = F.col(h) if isinstance(h, str) else h
    return (F.when(h < bright, "Very Bright")
            .when((h >= bright) & (h < moderate), "Moderately Bright")
            .otherwise("Dim"))


def orbit_category(orbit_id: Column | str = "orbit_id") -> Column:
    """Category from the first character of the orbit id; anything else is 'Unknown'."""
    col = F.col(orbit_id) if isinstance(orbit_id, str) else orbit_id
    expr = None
    for prefix, label in ORBIT_PREFIXES:
        cond = col.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Unknown")


def size_category(diameter: Column | str = "diameter") -> Column:
    """Report scheme: Small below 1 km, Medium 1 to 10 km inclusive, Large above, null Unknown."""
    d = F.col(diameter) if isinstance(diameter, str) else diameter
    return (F.when(d < 1, "Small")
            .when((d >= 1) & (d <= 10), "Medium")
            .when(d > 10, "Large")
            .otherwise("Unknown"))


def size_category_fine(diameter: Column | str = "diameter") -> Column:
    """Clustering scheme: Small < 1, Medium [1, 5), Large [5, 10), X-Large >= 10, null Unknown."""
    d = F.col(diameter) if isinstance(diameter, str) else diameter
    return (F.when(d < 1, "Small")
            .when(d < 5, "Medium")
            .when(d < 10, "Large")
            .when(d >= 10, "X-Large")
            .otherwise("Unknown"))


def brightness_label(albedo: Column | str = "albedo", threshold: float = 0.25) -> Column:
    """'Moderately Bright' when albedo >= threshold, else "Can't be seen" (null included)."""
    a = F.col(albedo) if isinstance(albedo, str) else albedo
    return F.when(a >= threshold, "Moderately Bright").otherwise("Can't be seen")


def visibility_label(albedo: Column | str = "albedo", threshold: float = 0.25) -> Column:
    """1.0 when albedo >= threshold, else 0.0 (null included)."""
    a = F.col(albedo) if isinstance(albedo, str) else albedo
    return F.when(a >= threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def scaled_magnitude(h: Column | str = "H", divisor: float = 5.0) -> Column:
    h = F.col(h) if isinstance(h, str) else h
    return h / F.lit(float(divisor))
