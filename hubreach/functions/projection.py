"""Inverse map projections to longitude/latitude degrees, as column expressions.

Supported coordinate systems:

* geographic degrees (WGS 84, GDA94, GDA2020, NAD83): unchanged; the datum
  shifts between them are about two metres and are ignored;
* spherical Web Mercator (EPSG:3857 and its aliases);
* transverse Mercator zones: UTM north and south (WGS 84) and MGA zones
  (GDA94, GDA2020), inverted with the series of Snyder, *Map Projections: A
  Working Manual* (1987), formulas 8-18 to 8-25.

Any other code raises ``ValueError`` instead of passing coordinates through.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
GRS80_F = 1 / 298.257222101

# EPSG codes of geographic systems treated as WGS 84.
GEOGRAPHIC_CODES = {4326, 4283, 7844, 4269, 4167}

# EPSG codes of spherical Web Mercator.
WEB_MERCATOR_CODES = {3857, 3785, 900913, 102100, 102113}


@dataclass(frozen=True)
class TransverseMercator:
    central_meridian: float
    false_easting: float
    false_northing: float
    scale: float
    flattening: float


def parse_code(crs: str | int) -> int:
    """EPSG number of ``'EPSG:3857'``, ``'epsg:3857'`` or ``3857``."""
    text = str(crs).strip().upper()
    if text.startswith("EPSG:"):
        text = text[5:]
    if not text.isdigit():
        raise ValueError(f"unsupported coordinate system: {crs!r}")
    return int(text)


def transverse_mercator(code: int) -> TransverseMercator | None:
    """Zone parameters for UTM (326zz, 327zz) and MGA (283zz, 78zz) codes, else None."""
    if 32601 <= code <= 32660:
        return TransverseMercator(6.0 * (code - 32600) - 183.0, 500000.0, 0.0, 0.9996, WGS84_F)
    if 32701 <= code <= 32760:
        return TransverseMercator(6.0 * (code - 32700) - 183.0, 500000.0, 10000000.0, 0.9996, WGS84_F)
    if 28348 <= code <= 28358:
        return TransverseMercator(6.0 * (code - 28300) - 183.0, 500000.0, 10000000.0, 0.9996, GRS80_F)
    if 7846 <= code <= 7859:
        return TransverseMercator(6.0 * (code - 7800) - 183.0, 500000.0, 10000000.0, 0.9996, GRS80_F)
    return None


def _web_mercator_inverse(x: Column, y: Column) -> Column:
    r = F.lit(WGS84_A)
    lon = x / r * F.lit(180.0 / math.pi)
    lat = (F.lit(2.0) * F.atan(F.exp(y / r)) - F.lit(math.pi / 2)) * F.lit(180.0 / math.pi)
    return F.struct(lon.alias("x"), lat.alias("y"))


def _tm_inverse(p: TransverseMercator, x: Column, y: Column) -> Column:
    a = WGS84_A
    e2 = p.flattening * (2 - p.flattening)
    ep2 = e2 / (1 - e2)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    m = (y - F.lit(p.false_northing)) / F.lit(p.scale)
    mu = m / F.lit(a * (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256))
    phi1 = (
        mu
        + F.lit(3 * e1 / 2 - 27 * e1**3 / 32) * F.sin(2 * mu)
        + F.lit(21 * e1**2 / 16 - 55 * e1**4 / 32) * F.sin(4 * mu)
        + F.lit(151 * e1**3 / 96) * F.sin(6 * mu)
        + F.lit(1097 * e1**4 / 512) * F.sin(8 * mu)
    )
    sin1, cos1, tan1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    c1 = F.lit(ep2) * cos1 * cos1
    t1 = tan1 * tan1
    w = F.lit(1.0) - F.lit(e2) * sin1 * sin1
    n1 = F.lit(a) / F.sqrt(w)
    r1 = F.lit(a * (1 - e2)) / F.pow(w, 1.5)
    d = (x - F.lit(p.false_easting)) / (n1 * F.lit(p.scale))
    d2 = d * d
    lat = phi1 - (n1 * tan1 / r1) * (
        d2 / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * d2 * d2 / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * d2 * d2 * d2 / 720
    )
    lon = F.lit(math.radians(p.central_meridian)) + (
        d
        - (1 + 2 * t1 + c1) * d2 * d / 6
        + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * d2 * d2 * d / 120
    ) / cos1
    return F.struct(F.degrees(lon).alias("x"), F.degrees(lat).alias("y"))


def to_wgs84_point(crs: str | int):
    """A function mapping a vertex struct ``(x, y)`` in ``crs`` to degrees."""
    code = parse_code(crs)
    if code in GEOGRAPHIC_CODES:
        return lambda v: v
    if code in WEB_MERCATOR_CODES:
        return lambda v: _web_mercator_inverse(v["x"], v["y"])
    tm = transverse_mercator(code)
    if tm is not None:
        return lambda v: _tm_inverse(tm, v["x"], v["y"])
    raise ValueError(f"unsupported coordinate system: EPSG:{code}")
