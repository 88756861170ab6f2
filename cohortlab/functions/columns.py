"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT2 = 2.0 ** 0.5

# Chebyshev fit of erfc from Numerical Recipes (erfcc); fractional error
# below 1.2e-7 everywhere. Coefficients in order of the powers of t.
ERFC_COEFFS = (
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
)


def clean_double(col: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(col), col)


def trimmed(col: Column) -> Column:
    """Strip leading and trailing white space (tabs and carriage returns too)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_double(col: Column) -> Column:
    """Text to double: white space stripped; empty, non-numeric and NaN text give NULL."""
    return clean_double(trimmed(col).try_cast("double"))


def strip_probe_suffix(col: Column) -> Column:
    """Remove every '_at' from a probe id, not only a trailing one."""
    return F.replace(col, F.lit("_at"), F.lit(""))


def first_symbol(col: Column) -> Column:
    """Text before the first '|' (all of it when there is none)."""
    return F.substring_index(col, "|", 1)


def erfc_nonneg(z: Column) -> Column:
    """erfc(z) for z >= 0 by the Chebyshev fit above."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = F.lit(ERFC_COEFFS[-1])
    for c in reversed(ERFC_COEFFS[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-z * z + poly)


def two_sided_normal_p(stat: Column) -> Column:
    """2 * (1 - Phi(|stat|)) = erfc(|stat| / sqrt 2), never above 1; NULL stays NULL."""
    p = erfc_nonneg(F.abs(stat) / F.lit(SQRT2))
    return F.when(p > 1, F.lit(1.0)).otherwise(p)


def erfc_sql(z: str) -> str:
    """The same fit as SQL text, for reference queries."""
    t = f"(1.0 / (1.0 + 0.5 * ({z})))"
    poly = repr(ERFC_COEFFS[-1])
    for c in reversed(ERFC_COEFFS[:-1]):
        poly = f"({c!r} + {t} * {poly})"
    return f"({t} * exp(-({z}) * ({z}) + {poly}))"


def seeded_hash(seed: int, key: Column) -> Column:
    """A reproducible 60-bit draw from md5(seed:key), independent of partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_hash_sql(seed: int, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15)) AS BIGINT)"


def seeded_uniform(seed: int, key: Column) -> Column:
    """A reproducible draw in [0, 1) from the seeded hash."""
    return seeded_hash(seed, key).cast("double") / F.lit(float(2 ** 60))


def source_file_name() -> Column:
    """The name of the file that a row was read from, as it is on disk: the metadata column holds it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
