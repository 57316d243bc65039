"""One row for what several sources or registrations describe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.names import comparable_name

PERSON_NAMES = ("first_name", "second_name", "surname")


def best_of_each(rows: DataFrame, keys: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """The row of each ``keys`` with the largest ``rank`` (compared in order, null lowest).

    A row with a null among its keys is like no other and stays.  Such rows are
    spread over the shuffle instead of meeting under one null key, and rows are
    compared before the shuffle first.  The other columns decide ties.
    """
    alone = F.when(F.greatest(*(F.col(k).isNull() for k in keys)), F.monotonically_increasing_id())
    rest = [c for c in rows.columns if c not in keys]
    ranked = rows.select(*keys, alone.alias("_alone"), F.struct(
        F.struct(*(r.alias(f"rank{i}") for i, r in enumerate(rank))).alias("rank"), *rest).alias("_row"))
    best = ranked.groupBy(*keys, "_alone").agg(F.max("_row").alias("_row"))
    return best.select(*(F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in rows.columns))


def person_ids(customers: DataFrame) -> DataFrame:
    """``(id, person_id)`` for every customer who registered before under another id; the others are not listed.

    Two customers are one person when their three names (see
    :func:`comparable_name`) and their birthdates are present and equal.  The
    person keeps the smallest id.
    """
    names = [comparable_name(c).alias(c) for c in PERSON_NAMES]
    known = customers.select("id", *names, "birthdate").dropna()
    keys = [*PERSON_NAMES, "birthdate"]
    repeated = known.groupBy(*keys).agg(F.min("id").alias("person_id"), F.max("id").alias("_last"))
    repeated = repeated.where("person_id < _last").drop("_last")
    return known.join(repeated, keys).where("id > person_id").select("id", "person_id")
