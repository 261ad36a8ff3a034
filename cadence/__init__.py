"""cadence: Spark jobs for a media-service activity warehouse and its side analyses.

The package turns raw activity logs and a content catalogue into a day-partitioned star
schema and reports over it, cleans and ranks keyword-interest extracts, profiles survey-like
tables, and measures engagement and word use in forum submissions. Every operator is a
DataFrame transformation built from Spark's own functions, so Catalyst plans it and the work
is partitioned across the cluster.

Layout:
    functions/  column expressions (dates, text) used by the operators
    operators/  DataFrame -> DataFrame building blocks (reports, star schema, profiling ...)
    sources/    readers and writers for the raw, landed and processed zones
    plans/      end-to-end jobs that bind a folder of tables to the operators
    streaming/  Structured Streaming versions of the landing and running reports
"""

__version__ = "0.1.0"
