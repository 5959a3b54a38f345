"""Joins that stay balanced when one key holds a large share of the rows.

A celebrity id can be named by a third of all friend lists.  In a plain
shuffle join on the friend id, every row for that id lands in one task.
Here each row of the large side also carries a salt from 0 to ``SALTS`` - 1,
taken from a column that varies within a key, and the lookup side holds one
copy of each row per salt.  A key's rows then spread over up to ``SALTS``
tasks.

The plan is the same for every key and every size: nothing is counted
beforehand, no job runs before the caller acts and nothing is broadcast by
force.  The salt is a hash, not a random number, so a task that runs again
after a lost executor deals its rows out as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16  # tasks that share a key's rows; also the copies made of each lookup row


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                spread: str = "user_id") -> DataFrame:
    """``big.join(lookup, key, how)`` for a lookup side with one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``;
    ``spread`` names the column of ``big`` that deals out the rows of a key.
    """
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
