"""Stored tables as SQL views of the session.

Jobs store each table in its own Parquet folder. Registering those folders
as temporary views lets analysts query the star model and the published
reports with ``spark.sql``, as they would in a reporting database.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from stockroom.sources.sinks import current_version


def register_views(spark: SparkSession, folder: str, names: Iterable[str], prefix: str = "") -> list[str]:
    """Create or replace a temporary view ``prefix + name`` for each table folder ``folder/name``."""
    created = []
    for name in names:
        view = f"{prefix}{name}"
        spark.read.parquet(f"{folder.rstrip('/')}/{name}").createOrReplaceTempView(view)
        created.append(view)
    return created


def register_star(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Views over the seven star tables stored under ``folder``."""
    from stockroom.plans.star import STAR_TABLES

    return register_views(spark, current_version(spark, folder), STAR_TABLES, prefix)


def register_reports(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Views over the twenty report tables published under ``folder``."""
    from stockroom.plans.reports import REPORTS

    return register_views(spark, folder, REPORTS, prefix)
