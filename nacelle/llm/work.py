"""What the operators share: intermediate tables in the cluster's shared folder, and the way into Python."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from nacelle.session import new_work_dir, ship_code

# Rows reach Python in batches of this size, so that long texts don't add up to large ones.
BATCH_BYTES = 4_000_000
# Folders of the tables that the running operator has written, if it deletes them at its end.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def python_ready() -> None:
    """Make the session run this package's Python functions, in batches bounded by their bytes."""
    ship_code()
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _table_dir(spark: SparkSession, name: str) -> str:
    path = new_work_dir(spark, name)
    if (tables := _on_the_way.get()) is not None:
        tables.append(path)
    return path


def leaves_only_its_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write what an operator returns, then delete the tables that it wrote on the way."""
    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        tables: list[str] = []
        outer = _on_the_way.set(tables)
        try:
            result = operator(*args, **kwargs)
        finally:
            _on_the_way.reset(outer)
        kept = written(result, operator.__name__.replace("_", "-"))
        context = kept.sparkSession.sparkContext
        for path in tables:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        return kept
    return run


def joins_by_shuffle(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator without broadcast joins.

    Spark's driver gathers each table that it broadcasts. One that is small enough
    does no harm, but those of an operator with dozens of joins add up.
    """
    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        conf, limit = SparkSession.active().conf, "spark.sql.autoBroadcastJoinThreshold"
        before = conf.get(limit)
        conf.set(limit, -1)
        try:
            return operator(*args, **kwargs)
        finally:
            conf.set(limit, before)
    return run


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later steps then start from the files, so a lost executor costs a reread
    instead of a replay of everything before.
    """
    path = _table_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_in_buckets(df: DataFrame, name: str, column: str, buckets: int) -> DataFrame:
    """Like ``written``, with all rows of one ``column`` value in one bucket, so that grouping by it moves none of them."""
    spark = df.sparkSession
    path = _table_dir(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.format("parquet").bucketBy(buckets, column).option("path", path).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the catalog's entry: the files and what was read from it stay usable
    return found
