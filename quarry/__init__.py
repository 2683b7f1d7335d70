"""quarry: business analytics jobs expressed as Spark DataFrame plans.

Subpackages
-----------
sources    table schemas, readers for extracts and tables, writers for reports
functions  column expressions used by cleaning steps (text, dates, numbers, bins)
operators  DataFrame -> DataFrame building blocks (dedupe, ranking, quantiles,
           incident, sales, churn and panel-forecast operators)
plans      jobs of the form job(spark, folder) -> DataFrame that read the raw
           tables under ``folder`` and compose operators into one report
streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
