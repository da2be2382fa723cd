"""Column expressions.

Random choices in this package never use a generator whose sequence depends
on partitioning.  A draw is a pure function of (seed, purpose, row key): the
first 13 hex digits of the MD5 of ``"seed:purpose:key"`` read as an integer.
Dividing by 2**52 gives a uniform value in [0, 1).  The same draw is easy to
state in SQL engines, so sampling decisions can be checked row by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(seed: int, purpose: str, key) -> Column:
    """Integer draw in [0, 2**52) fixed by seed, purpose and row key."""
    text = F.concat(F.lit(f"{seed}:{purpose}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def hash_draw(seed: int, purpose: str, key) -> Column:
    """Uniform draw in [0, 1) fixed by seed, purpose and row key."""
    return hash_key(seed, purpose, key).cast("double") / F.lit(TWO_POW_52)


def nan_to_null(c) -> Column:
    """NaN becomes null, so that comparisons and aggregates skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio_or_zero(num, den) -> Column:
    """num / den, with 0 when the quotient is undefined (0/0 or x/0)."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")),
                      F.lit(0.0))


def species_name(taxon) -> Column:
    """'s__' followed by everything after the first 's__' of a lineage.

    A second 's__' part or a '|t__' strain part stays inside the name; a
    lineage without 's__' is prefixed whole.
    """
    t = _col(taxon)
    pos = F.instr(t, "s__")
    return F.concat(F.lit("s__"),
                    F.when(pos > 0, t.substr(pos + 3, F.lit(1 << 30))).otherwise(t))
