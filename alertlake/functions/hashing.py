"""Seeded, engine-independent pseudo-random keys built on MD5.

``rand`` and ``hash`` differ between engines and versions; the MD5 of a seeded
text is stable everywhere, so samples are reproducible for a seed and do not
depend on file order or partitioning.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column
from pyspark.sql import functions as F

# The integer read from 15 hex digits lies in [0, 16**15).
HASH_SPAN = 16 ** 15


def seeded_digest(seed: int | str, text: Column) -> Column:
    """Lower-case hex MD5 of '<seed>:' followed by ``text`` (empty when null)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(text.cast("string"), F.lit(""))))


def digest_prefix_int(digest: Column) -> Column:
    """The integer whose hex digits are the first 15 characters of ``digest``."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def fraction_threshold(fraction: float | str) -> int:
    """Smallest integer T with ``h < T`` exactly when ``h < fraction * 16**15``."""
    return ceil(Fraction(str(fraction)) * HASH_SPAN)
