"""trackscope: trajectory analytics for GPS fix tables on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst can prune columns, push filters
into the Parquet scan and keep whole-stage code generation intact.  Jobs in
:mod:`trackscope.plans` read the raw tables from a folder and compose the
operators; :mod:`trackscope.streaming` runs the same logic as Structured
Streaming queries.
"""

__version__ = "0.1.0"
