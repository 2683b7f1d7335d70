"""Structured Streaming jobs: incremental ingest and continuously maintained rollups.

Each job reads a landing folder of Parquet files as a file stream, keeps its
progress in a checkpoint folder and writes its result so that a stop and
restart at any point neither loses nor repeats a row.
"""
