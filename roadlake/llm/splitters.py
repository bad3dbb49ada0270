"""Range partitioning of byte strings using splitters (range boundaries) sampled from all keys.

As in Spark's own range partitioning, there is one splitter per bucket and one bucket per task.
Exposing the splitters lets a task pack or sort each bucket's data before the shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from roadlake.workspace import materialized

_SAMPLES_PER_BUCKET = 32


def sampling_step(bucket_size: int) -> int:
    """Return the sampling interval, i.e. the number of input keys per sampled key."""
    return max(1, bucket_size // _SAMPLES_PER_BUCKET)


def choose_splitters(sample: DataFrame, bucket_size: int) -> np.ndarray:
    """Sort the sample's binary `key` column on the cluster and collect the bucket boundaries."""
    samples_per_bucket = bucket_size // sampling_step(bucket_size)
    row_id = monotonically_increasing_id()
    with materialized(sample.withColumn("tie", row_id), "key-sample") as keys:
        sorted_keys = keys.orderBy("key", "tie").withColumn("number", row_id)
        boundaries = (
            sorted_keys.filter(col("number") % samples_per_bucket == 0)
            .select("key")
            .toArrow()
        )
    return np.sort(boundaries["key"].to_numpy())[1:]


def assign_buckets(
    keys: pa.Array, splitters: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Return each key's bucket, using `salts` to spread duplicate keys that span several buckets."""
    keys = keys.to_numpy(zero_copy_only=False)
    min_bucket, max_bucket = (
        np.searchsorted(splitters, keys, side) for side in ("left", "right")
    )
    return min_bucket + salts % (max_bucket - min_bucket + 1)
