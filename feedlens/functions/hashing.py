"""Repeatable hashing and seeded draws.

Random draws are derived from a hash of (seed, keys) rather than ``rand()``, so
the same seed gives the same rows whatever the partitioning or the number of
executors, and a lost task recomputes exactly the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and feeds each argument's hash into the
# next one as its seed.  This constant hashes (seed 42) to 0, so placing it
# first makes the next argument hash with XXH64 seed 0, the standard variant.
_SEED_ZERO_PREFIX = -365884300664092260

_TWO_POW_53 = float(2**53)


def xxh64_seed0(col: Column) -> Column:
    """Signed XXH64 with seed 0 of a column's bytes (8 little-endian bytes for a bigint)."""
    return F.xxhash64(F.lit(_SEED_ZERO_PREFIX), col)


def unsigned_mod(signed_hash: Column, n: int) -> Column:
    """The unsigned 64-bit value of ``signed_hash`` modulo ``n``.

    A negative signed value v stands for v + 2^64, so its remainder is
    ``(v mod n + 2^64 mod n) mod n``.
    """
    wrap = (2**64) % n
    base = F.pmod(signed_hash, F.lit(n))
    return F.when(signed_hash < 0, F.pmod(base + F.lit(wrap), F.lit(n))).otherwise(base).cast("int")


def hash_bucket(user: Column, n: int, id_bytes: int = 8) -> Column:
    """Bucket of a user: unsigned XXH64 (seed 0) of the little-endian id, modulo ``n``.

    ``id_bytes`` is the width the id is hashed at (8 for bigint, 4 for int), so
    buckets can match an assignment made elsewhere on the same ids.
    """
    if id_bytes == 8:
        return unsigned_mod(xxh64_seed0(user.cast("long")), n)
    if id_bytes == 4:
        return unsigned_mod(xxh64_seed0(user.cast("int")), n)
    raise ValueError("id_bytes must be 4 or 8")


def uniform(*keys: Column) -> Column:
    """A uniform double in [0, 1) determined by the key columns (53 random bits)."""
    h = F.xxhash64(*keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
