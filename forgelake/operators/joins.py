"""Join helpers for skewed data, where one key can account for a large share of all rows."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from forgelake.sources.scratch import Scratch

# Broadcast threshold in bytes of raw values. The resulting hash table is a few times larger.
BROADCAST_LIMIT_SETTING = "spark.forgelake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 24 * 1024**2


@dataclass(frozen=True)
class Lookup:
    """A lookup table materialized in ``scratch`` for joining with a large table."""

    rows: DataFrame
    is_broadcast: bool
    scratch: Scratch

    @property
    def side(self) -> DataFrame:
        """The DataFrame to join with, marked for broadcast if its measured size is within the threshold.

        Otherwise it is a plain scan, so both sides are shuffled, which lets adaptive query execution (AQE) split the
        large side's skewed partitions.
        """
        return broadcast(self.rows) if self.is_broadcast else self.rows

    def where(self, condition: Column) -> "Lookup":
        """Return a copy of this lookup filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))


def materialize_lookup(df: DataFrame, scratch: Scratch) -> Lookup:
    """Save ``df`` to scratch space and use its measured size to decide whether to broadcast it."""
    saved_df, size_bytes = scratch.save_measured(df)
    should_broadcast = size_bytes <= int(
        scratch.spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return Lookup(saved_df, should_broadcast, scratch)


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that skewed partitions on the other side of a join can be split.

    Without the hint, Spark would reuse the aggregate's partitioning for the join, and AQE splits skewed partitions only
    when both sides come directly from a shuffle.
    """
    return df.hint("rebalance")
