"""Table sinks that audit what they write, while they write it.

Spark observes the checks' counts on each micro-batch as it goes to the table,
so nothing is read a second time. Counts are kept per micro-batch beside the
table; a repeated micro-batch replaces its own rows and its own counts, and an
audit of the run adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from nacelle.operators.audits import Check
from nacelle.session import start_stream

COUNTS_SCHEMA = "check string, rows bigint, violations bigint, hits bigint, members array<string>"


def start_audited_sink(df: DataFrame, checks: list[Check], table_path: str, audit_path: str, checkpoint: str,
                       once: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Write a stream to ``table_path`` with the counts of ``checks`` under ``audit_path``. A failed check stops nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        batch.observe(seen, *[part for k, check in enumerate(checks) for part in check.parts(k)]).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        found = seen.get
        rows = [(check.name, *[found.get(f"{name}{k}") for name in ("rows", "violations", "hits", "members")]) for k, check in enumerate(checks)]
        batch.sparkSession.createDataFrame(rows, COUNTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{audit_path}/batch={batch_id}")

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start_stream(df.sparkSession, writer.trigger(availableNow=True) if once else writer.trigger(processingTime=processing_time))


def audit_of_run(spark: SparkSession, checks: list[Check], audit_path: str) -> DataFrame:
    """One row per check over all that the job wrote so far, across restarts: ``check, rows_checked, violations, passed``."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{audit_path}/batch=*")
    total = counts.groupBy("check").agg(*[F.sum(name).alias(name) for name in ("rows", "violations", "hits")],
                                        F.array_distinct(F.flatten(F.collect_set("members"))).alias("members"))
    kinds = spark.createDataFrame([(c.name, c.wanted) for c in checks], "check string, wanted int")
    distinct = F.size("members")
    rows = F.when(F.col("wanted") > 1, distinct).otherwise(F.col("rows")).cast("bigint")
    found = F.when(F.col("wanted") > 1, distinct).otherwise(F.col("hits"))
    violations = F.when(F.col("wanted") > 0, (found < F.col("wanted")).cast("bigint")).otherwise(F.col("violations"))
    return (kinds.join(total, "check").select("check", rows.alias("rows_checked"), violations.alias("violations"))
            .withColumn("passed", F.col("violations") == 0))
