"""Seeded, order-free randomness.

Every random choice (fold order, dummy draws, bootstrap indices, landmark
choice) is a hash of text built from a seed, a purpose prefix and row keys, so
results do not depend on partitioning or row order, and reruns agree.

``hash32(text)`` is the first 8 hex digits of the MD5 of ``text`` read as an
unsigned integer in [0, 2**32).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def hash32(*parts: Column | str) -> Column:
    """Hash of the ':'-joined parts; string arguments are literals."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    text = F.concat_ws(":", *cols)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform01(*parts: Column | str) -> Column:
    """A value in [0, 1) drawn from ``hash32`` of the parts."""
    return hash32(*parts) / F.lit(float(HASH_RANGE))
