"""Value expressions: units, storage types, ward and status names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.schemas import DEFAULT_WARD_NAMES, MEASURE_TYPE, OCCUPANCY_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fahrenheit_to_celsius(c: Column | str) -> Column:
    """(t - 32) * 5 / 9 on a double, unrounded; null stays null."""
    return (_col(c).cast("double") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def to_storage_decimal(c: Column | str, decimal_type: str = MEASURE_TYPE) -> Column:
    """Round a measure half-up into the storage decimal; null when it does not fit.

    NaN, infinities and magnitudes that round to 10^(precision-scale) or more
    have no storage value and give null; use :func:`storage_overflow` to tell
    them apart from a measure that was null to begin with.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast(decimal_type))


def storage_overflow(c: Column | str, decimal_type: str = MEASURE_TYPE) -> Column:
    """True when a non-null measure cannot be stored (NaN, infinite or too large)."""
    c = _col(c)
    return c.isNotNull() & to_storage_decimal(c, decimal_type).isNull()


def lookup(c: Column | str, mapping: Mapping, fallback: Column | None = None) -> Column:
    """Map a value through a small fixed dictionary, passing others through."""
    c = _col(c)
    if not mapping:
        return fallback if fallback is not None else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), c)
    return F.coalesce(found, fallback if fallback is not None else c)


def ward_name(c: Column | str, mapping: Mapping[str, str] = DEFAULT_WARD_NAMES) -> Column:
    """Ward display name of a home-style room id; other ids pass through."""
    return lookup(c, mapping)


def occupancy_label(c: Column | str, labels: Mapping[int, str] = OCCUPANCY_LABELS) -> Column:
    """'Occupied' for 1, 'Not Occupied' for 0, other values as decimal text."""
    c = _col(c)
    return lookup(c.cast("int"), labels, fallback=c.cast("string"))
