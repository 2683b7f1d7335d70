"""Jobs: ``job(spark, folder) -> DataFrame``.

Each job reads the raw tables under ``folder`` with their declared schemas and
composes operators into one result. Jobs that publish tables write them under
``quarry.session.tables_root(spark)``.
"""
