"""Published tables: fixed names that always lead to the newest complete run.

A run writes its tables into a version folder of its own and is published by one small
file that names this folder.  Readers take the latest such file, so they see all tables
of a run or none, and a reader that started earlier keeps the version it began with.
Nothing is overwritten or deleted; versions no longer read can be removed by hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .tables import list_dir, read_text_file, write_text_file


class NotPublished(LookupError):
    """No run has published tables at this place yet."""


def new_version(place: str) -> str:
    """A fresh folder for a run's tables."""
    return f"{place.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, place: str, version: str) -> None:
    """Make the tables in ``version`` the published ones, all at once."""
    pointers = f"{place.rstrip('/')}/published"
    while True:
        latest = max((int(n) for n in list_dir(spark, pointers) if n.isdigit()), default=0)
        if write_text_file(spark, f"{pointers}/{latest + 1:010d}", version):
            return


def published_version(spark: SparkSession, place: str) -> str | None:
    """The folder with the published tables, None before the first run."""
    pointers = f"{place.rstrip('/')}/published"
    latest = max((n for n in list_dir(spark, pointers) if n.isdigit()), default=None)
    return None if latest is None else read_text_file(spark, f"{pointers}/{latest}")


def read_published(spark: SparkSession, place: str, *names: str) -> list[DataFrame]:
    """The named tables of the newest complete run, all from the same run."""
    version = published_version(spark, place)
    if version is None:
        raise NotPublished(f"nothing is published at {place}")
    return [spark.read.parquet(f"{version}/{name}") for name in names]
