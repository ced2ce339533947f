"""Wind-turbine telemetry analytics on Spark.

One feed of JSON sensor readings is decoded, labelled for condition, filtered
into asset events and vibration alerts, aggregated into windowed power and grid
statistics per farm, and audited. Every transform is a DataFrame -> DataFrame
function, so the same code runs on batch tables and on Structured Streaming.
"""

__version__ = "0.1.0"
