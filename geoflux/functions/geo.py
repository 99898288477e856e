"""Column expressions for coordinates: parsing, validity and distances.

Everything here builds plain Spark expressions, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres and the kilometre-to-mile factor of the
# great-circle distance.
EARTH_RADIUS_KM = 6371.0
KM_TO_MILES = 0.621371

# A coordinate written as a decimal number: optional sign, at least one digit with an
# optional point before, among or after the digits, optional exponent; or the word NaN.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"
NAN_WORD = "NaN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text) -> Column:
    """Read text as a double when it is a plain decimal number or NaN, else null.

    Surrounding spaces, words such as ``n/a`` and Java-style suffixes give null,
    never an error, so a dirty field cannot fail a job.
    """
    t = _col(text)
    ok = t.rlike(DECIMAL_PATTERN) | (t == F.lit(NAN_WORD))
    return F.when(ok, t.try_cast("double"))


def is_finite(*cols) -> Column:
    """True when every column is non-null, not NaN and not infinite."""
    cond = None
    for c in cols:
        x = _col(c)
        one = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        cond = one if cond is None else (cond & one)
    return cond


def finite_or_null(c) -> Column:
    """The value when it is finite, otherwise null (for min and max over finite values)."""
    return F.when(is_finite(c), _col(c))


def trunc_int(c) -> Column:
    """Drop the fraction toward zero, as an int (null when out of int range)."""
    x = _col(c)
    t = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    return t.try_cast("int")


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres between two (lat, lon) points in degrees.

    ``d = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2)`` is clamped to
    [0, 1] before ``2·R·asin(sqrt(d))``; a null coordinate gives null.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    s1 = F.sin(dlat / 2)
    s2 = F.sin(dlon / 2)
    d = s1 * s1 + F.cos(p1) * F.cos(p2) * s2 * s2
    d = F.when(d > 1, F.lit(1.0)).when(d < 0, F.lit(0.0)).otherwise(d)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(d))


def km_to_miles(km) -> Column:
    return _col(km) * F.lit(KM_TO_MILES)


def in_window(lon, lat, min_lon, max_lon, min_lat, max_lat) -> Column:
    """Bounds-inclusive test of a point against a lon/lat window."""
    x, y = _col(lon), _col(lat)
    return (x >= _col(min_lon)) & (x <= _col(max_lon)) & (y >= _col(min_lat)) & (y <= _col(max_lat))


def evaluate_once(*fields: Column) -> Column:
    """Generator that emits ``fields`` as the columns of exactly one row per input row.

    Filters on parsed fields are otherwise pushed below the projection that
    parses them, and the parsing expression (a split, say) is then copied
    into every condition and evaluated once per use.  A filter cannot pass
    a generator, so each field is computed once and still runs in generated
    code.
    """
    return F.inline(F.array(F.struct(*fields)))
