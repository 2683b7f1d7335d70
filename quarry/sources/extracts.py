"""Headered CSV extracts: read with a declared schema, stack yearly files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.functions.text import snake_case


def read_extract(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None,
                 keep: list[str] | None = None, drop: list[str] | None = None,
                 snake: bool = True) -> DataFrame:
    """Scan headered, quoted CSV files into a DataFrame.

    With ``schema`` the header names are replaced by the declared names; without
    it every column is read as text (no inference pass over the data). Column
    names are trimmed and, with ``snake``, turned into snake case.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", False).option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(paths)
    df = normalize_columns(df, snake=snake)
    if keep:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    return df


def normalize_columns(df: DataFrame, snake: bool = True) -> DataFrame:
    """Trim column names; with ``snake`` also map spaces and hyphens to '_' and lower-case."""
    names = [snake_case(c) if snake else c.strip() for c in df.columns]
    return df.toDF(*names)


def union_extracts(*dfs: DataFrame) -> DataFrame:
    """Stack extracts by column name; duplicates stay, missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
