"""SWEREF 99 TM (EPSG:3006) transverse Mercator as native Column expressions.

The projection is the Gauss–Krüger series of the transverse Mercator on the
GRS80 ellipsoid (central meridian 15°E, scale 0.9996, false easting
500 000 m, false northing 0), written as Spark arithmetic so it runs inside
whole-stage code generation with no Python worker.  Forward and inverse
agree to about 1e-9 degrees over Sweden.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS80 ellipsoid and SWEREF 99 TM grid parameters.
A_AXIS = 6378137.0
FLATTENING = 1.0 / 298.257222101
LON0_DEG = 15.0
SCALE = 0.9996
FALSE_NORTHING = 0.0
FALSE_EASTING = 500000.0

_E2 = FLATTENING * (2.0 - FLATTENING)
_N = FLATTENING / (2.0 - FLATTENING)
_AHAT = A_AXIS / (1.0 + _N) * (1.0 + _N ** 2 / 4.0 + _N ** 4 / 64.0)

# Series coefficients of the Gauss-Krüger formulas, as published.
_A = _E2
_B = (5.0 * _E2 ** 2 - _E2 ** 3) / 6.0
_C = (104.0 * _E2 ** 3 - 45.0 * _E2 ** 4) / 120.0
_D = (1237.0 * _E2 ** 4) / 1260.0
_BETA = [
    _N / 2.0 - 2.0 * _N ** 2 / 3.0 + 5.0 * _N ** 3 / 16.0 + 41.0 * _N ** 4 / 180.0,
    13.0 * _N ** 2 / 48.0 - 3.0 * _N ** 3 / 5.0 + 557.0 * _N ** 4 / 1440.0,
    61.0 * _N ** 3 / 240.0 - 103.0 * _N ** 4 / 140.0,
    49561.0 * _N ** 4 / 161280.0,
]
_DELTA = [
    _N / 2.0 - 2.0 * _N ** 2 / 3.0 + 37.0 * _N ** 3 / 96.0 - _N ** 4 / 360.0,
    _N ** 2 / 48.0 + _N ** 3 / 15.0 - 437.0 * _N ** 4 / 1440.0,
    17.0 * _N ** 3 / 480.0 - 37.0 * _N ** 4 / 840.0,
    4397.0 * _N ** 4 / 161280.0,
]
_AS = _E2 + _E2 ** 2 + _E2 ** 3 + _E2 ** 4
_BS = -(7.0 * _E2 ** 2 + 17.0 * _E2 ** 3 + 30.0 * _E2 ** 4) / 6.0
_CS = (224.0 * _E2 ** 3 + 889.0 * _E2 ** 4) / 120.0
_DS = -(4279.0 * _E2 ** 4) / 1260.0


def _stage(df: DataFrame, steps: list[dict[str, Column]], keep: dict[str, str]) -> DataFrame:
    """Evaluate ``steps`` as successive projections, then keep the renamed outputs.

    Each intermediate term is a column referenced several times later, so
    the optimizer keeps one projection per step instead of copying the
    trigonometric subtrees into every use.
    """
    temps = []
    for step in steps:
        df = df.withColumns(step)
        temps += list(step)
    df = df.withColumns({out: F.col(src) for out, src in keep.items()})
    return df.drop(*[t for t in temps if t not in keep])


def add_sweref(df: DataFrame, lat: str, lon: str, easting: str = "easting",
               northing: str = "northing") -> DataFrame:
    """Add SWEREF 99 TM easting/northing columns computed from lat/lon columns (staged)."""
    phi, dlam, s = F.col("_tm_phi"), F.col("_tm_dlam"), F.col("_tm_s")
    phic, xi, eta = F.col("_tm_phic"), F.col("_tm_xi"), F.col("_tm_eta")
    north, east = xi, eta
    for i, b in enumerate(_BETA, start=1):
        north = north + _lit(b) * F.sin(_lit(2 * i) * xi) * F.cosh(_lit(2 * i) * eta)
        east = east + _lit(b) * F.cos(_lit(2 * i) * xi) * F.sinh(_lit(2 * i) * eta)
    k = _lit(SCALE * _AHAT)
    steps = [
        {"_tm_phi": F.radians(F.col(lat)),
         "_tm_dlam": F.radians(F.col(lon)) - _lit(math.radians(LON0_DEG))},
        {"_tm_s": F.sin(phi)},
        {"_tm_phic": phi - s * F.cos(phi) * (_lit(_A) + s * s * (_lit(_B) + s * s * (_lit(_C) + s * s * _lit(_D))))},
        {"_tm_xi": F.atan2(F.tan(phic), F.cos(dlam)), "_tm_eta": F.atanh(F.cos(phic) * F.sin(dlam))},
        {"_tm_e": k * east + _lit(FALSE_EASTING), "_tm_n": k * north + _lit(FALSE_NORTHING)},
    ]
    return _stage(df, steps, {easting: "_tm_e", northing: "_tm_n"})


def add_wgs84(df: DataFrame, easting: str, northing: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add latitude/longitude columns computed from SWEREF 99 TM easting/northing (staged)."""
    k = _lit(SCALE * _AHAT)
    xi, eta = F.col("_ti_xi"), F.col("_ti_eta")
    xi_p, eta_p = xi, eta
    for i, d in enumerate(_DELTA, start=1):
        xi_p = xi_p - _lit(d) * F.sin(_lit(2 * i) * xi) * F.cosh(_lit(2 * i) * eta)
        eta_p = eta_p - _lit(d) * F.cos(_lit(2 * i) * xi) * F.sinh(_lit(2 * i) * eta)
    xp, ep, phic, s = F.col("_ti_xp"), F.col("_ti_ep"), F.col("_ti_phic"), F.col("_ti_s")
    steps = [
        {"_ti_xi": (F.col(northing) - _lit(FALSE_NORTHING)) / k,
         "_ti_eta": (F.col(easting) - _lit(FALSE_EASTING)) / k},
        {"_ti_xp": xi_p, "_ti_ep": eta_p},
        {"_ti_phic": F.asin(F.sin(xp) / F.cosh(ep)),
         "_ti_lon": F.degrees(_lit(math.radians(LON0_DEG)) + F.atan2(F.sinh(ep), F.cos(xp)))},
        {"_ti_s": F.sin(phic)},
        {"_ti_lat": F.degrees(phic + s * F.cos(phic) * (_lit(_AS) + s * s * (_lit(_BS) + s * s * (_lit(_CS) + s * s * _lit(_DS)))))},
    ]
    return _stage(df, steps, {lat: "_ti_lat", lon: "_ti_lon"})


def _lit(x: float) -> Column:
    return F.lit(float(x))


def to_sweref(lat: Column, lon: Column) -> tuple[Column, Column]:
    """(easting, northing) in metres of WGS84 (lat, lon) in degrees; NULL in, NULL out."""
    phi = F.radians(lat)
    dlam = F.radians(lon) - _lit(math.radians(LON0_DEG))
    s = F.sin(phi)
    s2 = s * s
    phi_c = phi - s * F.cos(phi) * (_lit(_A) + s2 * (_lit(_B) + s2 * (_lit(_C) + s2 * _lit(_D))))
    xi = F.atan2(F.tan(phi_c), F.cos(dlam))
    eta = F.atanh(F.cos(phi_c) * F.sin(dlam))
    north = xi
    east = eta
    for i, b in enumerate(_BETA, start=1):
        north = north + _lit(b) * F.sin(_lit(2 * i) * xi) * F.cosh(_lit(2 * i) * eta)
        east = east + _lit(b) * F.cos(_lit(2 * i) * xi) * F.sinh(_lit(2 * i) * eta)
    k = _lit(SCALE * _AHAT)
    return k * east + _lit(FALSE_EASTING), k * north + _lit(FALSE_NORTHING)


def from_sweref(easting: Column, northing: Column) -> tuple[Column, Column]:
    """(lat, lon) in degrees of SWEREF 99 TM (easting, northing) in metres."""
    k = _lit(SCALE * _AHAT)
    xi = (northing - _lit(FALSE_NORTHING)) / k
    eta = (easting - _lit(FALSE_EASTING)) / k
    xi_p = xi
    eta_p = eta
    for i, d in enumerate(_DELTA, start=1):
        xi_p = xi_p - _lit(d) * F.sin(_lit(2 * i) * xi) * F.cosh(_lit(2 * i) * eta)
        eta_p = eta_p - _lit(d) * F.cos(_lit(2 * i) * xi) * F.sinh(_lit(2 * i) * eta)
    phi_c = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lam = _lit(math.radians(LON0_DEG)) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
    s = F.sin(phi_c)
    s2 = s * s
    phi = phi_c + s * F.cos(phi_c) * (_lit(_AS) + s2 * (_lit(_BS) + s2 * (_lit(_CS) + s2 * _lit(_DS))))
    return F.degrees(phi), F.degrees(lam)
