"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from martsmith.llm.arrays import iter_slices
from martsmith.storage.scratch import estimate_input_bytes

T = TypeVar("T")

# Below this many bytes per core, a table with few files is repartitioned before CPU-intensive work.
_SMALL_BYTES_PER_CORE = 8 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key(*columns: str) -> Column:
    """Return a null-safe hash key of the given columns."""
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return struct(
        xxhash64(*hash_inputs).alias("high"), F.hash(*hash_inputs).alias("low")
    )


def wrap_rows_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Return ``(key, row)``, nesting all input columns in the ``row`` struct to avoid name collisions."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores if it has too few input files to keep them busy."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_input_bytes(df) < num_cores * _SMALL_BYTES_PER_CORE
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def sample_by_hash(
    df: DataFrame, limit: int, key: Column, value: Column
) -> pa.ChunkedArray:
    """Collect ``value`` for at most ``limit`` rows, sampled by the hash of ``key`` so partitioning has no effect."""
    fraction = min(1.0, 1.2 * limit / max(df.count(), 1))
    sampled = df.where(draw(key) < fraction).select(
        draw(key).alias("draw"), value.alias("value")
    )
    return sampled.orderBy("draw").limit(limit).toArrow()["value"]


def draw(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit("draw"), *keys), lit(1 << 52)) / (1 << 52)


def make_text_udf(
    batch_fn: Callable[[pa.Array], Mapping[str, object]], schema: str
) -> Callable[[Column], Column]:
    """Create a struct-valued Arrow UDF from a function that maps a few megabytes of texts to named arrays."""
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_slices(texts):
                result = batch_fn(texts[chunk])
                columns = [
                    pa.array(result[field.name], field.type) for field in arrow_type
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
    return arrow_udf(apply, spark_type).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory(*args)`` and caches the result per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
