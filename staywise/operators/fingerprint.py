"""Fingerprints that let a resumed job check whether its checkpoint was built from the same inputs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate that sums row hashes, so the result is independent of row order and partitioning.

    Doubles are cast to float before hashing so that upstream rounding error is not mistaken for a data change.
    """
    dtypes = dict(df.dtypes)
    value_exprs = (
        f"float(`{name}`)" if dtypes[name] == "double" else f"`{name}`"
        for name in columns
    )
    hash_args = ", ".join(f"isnull({expr}), {expr}" for expr in value_exprs)
    return F.expr(f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))")


def digest(*settings: object) -> str:
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:32]
