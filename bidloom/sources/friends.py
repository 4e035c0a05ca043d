"""Readers for the friend graph's vertex and edge Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Read the vertices, whose ids are expected to be unique."""
    return spark.read.schema("person_id long, person_name string, age int").parquet(
        path
    )


def read_friendships(spark: SparkSession, path: str) -> DataFrame:
    """Read the edges, which may be duplicated, appear in both directions or reference unknown people."""
    return spark.read.schema("src long, dst long").parquet(path)
