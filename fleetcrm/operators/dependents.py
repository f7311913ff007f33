"""Rows that hang on others, followed over declared links until nothing is added."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcrm.session import shared_dir


def links_of(rows: DataFrame, entity: str, key: str, references: dict[str, str]) -> DataFrame:
    """The links of a table's rows to the rows they refer to. ``references`` maps columns to the entity they name."""
    one = [rows.where(F.col(c).isNotNull()).select(F.lit(parent).alias("parent"), F.col(c).alias("parent_id"), F.lit(entity).alias("entity"), F.col(key).alias("id"))
           for c, parent in references.items()]
    return reduce(DataFrame.unionByName, one)


def dependents(start: DataFrame, links: DataFrame) -> DataFrame:
    """Every row of ``start`` (``entity``, ``id``) and every row that refers to one of them, directly or through others.

    ``links`` has ``parent``, ``parent_id``, ``entity``, ``id``. Each round follows the links of the rows found last, so a
    row is expanded once, circles end, and the number of rounds is the length of the longest chain.
    """
    shared_dir(start.sparkSession)
    links = links.distinct().checkpoint()
    found = newest = start.distinct().checkpoint()
    while not newest.isEmpty():
        parents = newest.select(F.col("entity").alias("parent"), F.col("id").alias("parent_id"))
        newest = links.join(parents, ["parent", "parent_id"], "left_semi").select("entity", "id").distinct() \
            .join(found, ["entity", "id"], "left_anti").checkpoint()
        found = found.unionByName(newest)
    return found
