"""Salted joins for skewed join keys.

A hot key's rows are distributed over several salt values, and the matching row on the other side
is replicated once per salt. All other keys join as usual. The choice of hot keys affects only how
the work is distributed, never the result.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, pmod, sequence, xxhash64

from ranksieve.session import get_broadcast_threshold, get_shuffle_partitions

# A key is hot when it has more rows than this.
HOT_ROWS = 10_000

# Only the hottest keys are salted. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1024

# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
SALTS_PER_TASK = 16

SAMPLED_ONE_IN = 100

# The random suffix prevents name collisions with the caller's columns.
_SALT = f"_salt_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's hottest keys, grouped by salt count.

    The salt count scales with a key's row count, keeping replicated rows under 1% of its rows.
    """

    tiers: Mapping[int, Sequence[int]] = field(default_factory=dict)
    key_types: Sequence[str] = ()

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], n_rows: str
    ) -> HotKeys:
        """Select hot keys from one row per key; ``n_rows`` is SQL for the key's row count."""
        top_keys = (
            counts.select(xxhash64(*keys), expr(f"bigint({n_rows}) AS n_rows"))
            .filter(f"n_rows > {HOT_ROWS}")
            .orderBy(desc("n_rows"))
            .take(MAX_HOT_KEYS)
        )
        max_tasks = get_shuffle_partitions(counts.sparkSession)
        tiers = defaultdict(list)
        for key_hash, row_count in top_keys:
            n_tasks = min(1 << (row_count // HOT_ROWS).bit_length(), max_tasks)
            tiers[SALTS_PER_TASK * n_tasks].append(key_hash)
        dtypes = dict(counts.dtypes)
        return cls(dict(tiers), [dtypes[key] for key in keys])

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate hot keys from a small sample, at the cost of a scan and a minimal shuffle."""
        counts = (
            df.select(*keys).sample(1 / SAMPLED_ONE_IN, seed=0).groupBy(*keys).count()
        )
        return cls.from_counts(counts, keys, f"count * {SAMPLED_ONE_IN}")

    def n_salts(self, keys: Sequence[str]) -> Column:
        """Return the salt count for each row's key, which is 1 unless the key is hot."""
        # Cast so that both sides produce the same hash, even if one uses a wider type.
        cast_keys = ", ".join(
            f"try_cast({key} AS {dtype})" for key, dtype in zip(keys, self.key_types)
        )
        count_sql = "1"
        for n, hashes in self.tiers.items():
            count_sql = f"if(xxhash64({cast_keys}) IN ({', '.join(map(str, hashes))}), {n}, {count_sql})"
        return expr(count_sql)

    def salted(self, keys: Sequence[str]) -> list[str]:
        """Return the join keys, including the salt column if there are hot keys."""
        return [*keys, _SALT] if self.tiers else list(keys)

    def scatter(
        self, df: DataFrame, keys: Sequence[str], spread: Sequence[str]
    ) -> DataFrame:
        """Salt hot-key rows by hashing ``spread``, so that task retries are deterministic."""
        if not self.tiers:
            return df
        return df.withColumn(_SALT, pmod(F.hash(*spread), self.n_salts(keys)))

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each hot-key row once per salt."""
        if not self.tiers:
            return df
        return df.withColumn(_SALT, explode(sequence(lit(0), self.n_salts(keys) - 1)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df``. For a saved table this is its file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str] | None = None,
    like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with at most one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``spread`` names the columns
    hashed into the salt (all by default), which should vary within a key. Unless ``hot`` is given
    or ``table`` is small enough to broadcast, ``df`` is eagerly scanned once to detect hot keys.
    ``like`` is a cheaper DataFrame with the same hot keys to scan instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = HotKeys() if will_be_broadcast(table) else HotKeys.find(like or df, keys)
    salted_df = hot.scatter(df, keys, spread or df.columns)
    return salted_df.join(hot.replicate(table, keys), hot.salted(keys), how).drop(_SALT)
