"""Detect key skew from metrics observed during a write, avoiding an extra scan."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Fixed so that the counts add at most 8 KB to each task's metrics.
NUM_BUCKETS = 512


class BucketCounter:
    """Counts rows per hash `bucket` of their keys."""

    def __init__(self, keys: Sequence[str]) -> None:
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS))
        self._observations: list[Observation] = []

    def counting(self, df: DataFrame) -> DataFrame:
        """Attach an observation that counts rows per bucket. Write the result before reading the counts."""
        observation = Observation()
        self._observations.append(observation)
        # The sketch has capacity for every bucket, so its counts are exact.
        bucket_counts = F.call_function(
            "approx_top_k", self.bucket, F.lit(NUM_BUCKETS), F.lit(NUM_BUCKETS)
        )
        return df.observe(observation, bucket_counts.alias("sizes"))

    def crowded(self, skew_threshold: int) -> list[int]:
        """Return the buckets that exceed the smallest bucket by more than `skew_threshold` rows.

        Any number of small groups spreads evenly across buckets, so a hot key shows up above that baseline.
        """
        if not self._observations:
            raise ValueError("no rows were passed through this tally")
        bucket_counts = Counter()
        for observation in self._observations:
            bucket_counts.update(dict(observation.get["sizes"]))
        min_count = min(bucket_counts[bucket] for bucket in range(NUM_BUCKETS))
        return [
            bucket
            for bucket, count in bucket_counts.items()
            if count - min_count > skew_threshold
        ]
