"""Filling a customer's missing attributes from lookups, keeping supplied values.

Every draw is seeded by the customer id, so the result repeats exactly and
does not depend on partitioning.  Consistency rules:

* the three name parts share one sex: that of the first supplied part found
  in the name lookup, else a drawn sex;
* a filled city lies in the customer's province (a missing province is taken
  from the supplied city, else drawn with the city by population);
* a filled address is listed for that province and city;
* a filled birthdate makes the age at registration 18 to 87 years;
* a filled category is a tier drawn the way activity scores are bucketed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.codes import ACTIVITY_TIER_BOUNDS, bucketize
from salesmart.functions.draws import uniform_index, uniform_int
from salesmart.functions.parsing import all_present
from salesmart.operators.sampling import assign_uniform, assign_weighted
from salesmart.session import bounded_broadcast

NAME_KINDS = (("first_name", "first"), ("second_name", "family"), ("surname", "patronymic"))


def _sexes(customers: DataFrame, name_parts: DataFrame, seed: int, lookup_rows: int) -> DataFrame:
    """``id, _sex``: the sex of the first supplied, listed name part, else a drawn one."""
    parts = customers.select("id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_prio"), F.lit(kind).alias("kind"), F.col(col).alias("name"))
        for i, (col, kind) in enumerate(NAME_KINDS)]))).where(F.col("name").isNotNull())
    lookup = bounded_broadcast(name_parts.select("kind", "name", "sex").distinct(), known_rows=lookup_rows)
    found = (parts.join(lookup, ["kind", "name"])
             .groupBy("id").agg(F.min(F.struct("_prio", "sex")).alias("_first")))
    sexes = sorted(r.sex for r in name_parts.select("sex").distinct().collect())
    drawn = F.element_at(F.array(*[F.lit(s) for s in sexes]),
                         (uniform_index(seed, "sex", len(sexes), "id") + 1).cast("int"))
    return (customers.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce(F.col("_first.sex"), drawn).alias("_sex")))


def fill_missing(customers: DataFrame, name_parts: DataFrame, cities: DataFrame, addresses: DataFrame,
                 seed: int, registered_from: str = "2023-01-01", registered_to: str = "2024-09-01",
                 min_age: int = 18, max_age: int = 87) -> DataFrame:
    """Return ``customers`` with every missing attribute filled; supplied values are kept.

    ``cities`` has ``province, city, population`` (population as a number,
    null when unknown).  Only customers with a gap take part in the draws;
    the others pass through as they are.
    """
    columns = schemas.CUSTOMERS.fieldNames()
    whole = all_present([c for c in columns if c != "id"])
    complete, customers = customers.where(whole).select(columns), customers.where(~whole)
    name_rows = name_parts.count()
    c = customers.join(_sexes(customers, name_parts, seed, name_rows), "id")

    # Name parts: a uniform member of (kind, sex) for each missing part.
    for col, kind in NAME_KINDS:
        pool = name_parts.where(F.col("kind") == kind).select(F.col("sex").alias("_sex"),
                                                             F.col("name").alias(f"_{col}"))
        c = assign_uniform(c, ["id"], pool, ["_sex"], [f"_{col}"], seed, tag=f"name-{kind}",
                           dim_rows=name_rows, keep_unmatched=True)
        c = c.withColumn(col, F.coalesce(F.col(col), F.col(f"_{col}"))).drop(f"_{col}")

    # Province: from the supplied city when it is listed, else with a city drawn by population.
    city_rows = cities.count()
    known = cities.select("province", "city").distinct()
    prov_of_city = known.groupBy(F.col("city").alias("_c")).agg(F.min("province").alias("_prov_of_city"))
    weights = cities.where(F.col("population").isNotNull()).select(
        F.col("province").alias("_wprov"), F.col("city").alias("_wcity"), "population")
    c = assign_weighted(c, ["id"], weights, "population", ["_wprov", "_wcity"], seed, tag="city")
    c = (c.join(bounded_broadcast(prov_of_city, known_rows=city_rows), F.col("city") == F.col("_c"), "left")
         .withColumn("region", F.coalesce("region", "_prov_of_city", "_wprov")))

    # City: uniform within the (possibly filled) province; the weighted city when none is listed.
    in_province = known.select(F.col("province").alias("region"), F.col("city").alias("_pcity"))
    c = assign_uniform(c, ["id"], in_province, ["region"], ["_pcity"], seed, tag="city-in-province",
                       dim_rows=city_rows, keep_unmatched=True)
    c = c.withColumn("city", F.coalesce("city", "_pcity", "_wcity"))

    # Address: uniform within (province, city), else within the province, else anywhere.
    addr_rows = addresses.count()
    exact = addresses.select(F.col("province").alias("region"), "city", F.col("address").alias("_a1"))
    wider = addresses.select(F.col("province").alias("region"), F.col("address").alias("_a2"))
    anywhere = addresses.select(F.lit(1).alias("_all"), F.col("address").alias("_a3"))
    c = assign_uniform(c, ["id"], exact, ["region", "city"], ["_a1"], seed, tag="address",
                       dim_rows=addr_rows, keep_unmatched=True)
    c = assign_uniform(c, ["id"], wider, ["region"], ["_a2"], seed, tag="address-province",
                       dim_rows=addr_rows, keep_unmatched=True)
    c = assign_uniform(c.withColumn("_all", F.lit(1)), ["id"], anywhere, ["_all"], ["_a3"], seed,
                       tag="address-any", dim_rows=addr_rows, keep_unmatched=True)
    c = c.withColumn("address", F.coalesce("address", "_a1", "_a2", "_a3"))

    # Registration time: uniform whole seconds in [registered_from, registered_to).
    start = dt.datetime.fromisoformat(registered_from)
    span = int((dt.datetime.fromisoformat(registered_to) - start).total_seconds())
    reg = F.timestamp_add("SECOND", uniform_index(seed, "registered", span, "id"),
                          F.lit(start).cast("timestamp_ntz"))
    c = c.withColumn("registered_at", F.coalesce("registered_at", reg))

    # Birthdate: age at registration between min_age and max_age by exact birthdays.
    r = F.to_date("registered_at")
    latest = F.add_months(r, -12 * min_age)
    earliest = F.date_add(F.add_months(r, -12 * max_age), 1)
    days = F.datediff(latest, earliest) + 1
    birth = F.date_add(earliest, uniform_index(seed, "birth", days, "id").cast("int"))
    c = c.withColumn("birthdate", F.coalesce("birthdate", birth))

    # Category: a 0-100 activity score bucketed into tiers.
    tier = bucketize(uniform_int(seed, "score", 0, 100, "id"), ACTIVITY_TIER_BOUNDS)
    c = c.withColumn("category", F.coalesce(F.col("category"), tier.cast("int")))
    return complete.unionByName(c.select(columns))
