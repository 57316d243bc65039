"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets form a class, and only classes are compared:

1. A class whose n-grams are mostly found nowhere else has no partner.  A fixed
   quarter of the n-gram hashes is enough to tell.
2. The n-grams of the remaining classes are ordered rare first.  Two similar
   sets share an n-gram of their prefixes, so classes are joined on those, and
   length, position and suffix filters drop most pairs.  Of n-grams that the
   same classes have, one is enough.
3. Each pair left is verified once on the whole sets.

To find who belongs together, not every pair of a large group is needed.  In a
few rounds, all classes that share an n-gram are compared with one of them;
pairs that are connected by then are never formed.  A last join compares all the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesmart.llm.graph import components, neighbourhoods
from salesmart.llm.text import TextBlock, free_name, map_text, mix, send_package, shingles, signed, stored
from salesmart.session import bounded_broadcast, cut_lineage
from salesmart.sources.tables import read_table

WORDS = 5
PERCENT = 80
SAMPLED = np.uint64(1 << 62)  # n-gram hashes below this are the fixed quarter
SUFFIX_PARTS = 32
LEADER_ROUNDS = 2


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, in order."""
    block = TextBlock(texts, lower=True)
    starts, ends, firsts = block.words()
    values, rows = shingles(block.hash_spans(starts, ends), firsts, size)
    cuts = np.searchsorted(rows, np.arange(block.rows + 1))
    return [np.unique(values[a:b]) for a, b in zip(cuts, cuts[1:])]


def _key(grams: np.ndarray) -> int:
    """Equal for equal sets: a sum does not depend on order."""
    return int(np.add.reduce(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64).view(np.int64))


def with_set_key(docs: DataFrame, text: str, key: str, n: str, size: int = WORDS) -> DataFrame:
    """``docs`` with the number of distinct n-grams and a key that equal sets share."""
    at = docs.columns.index(text)

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _sets(part.column(at), size)
        return pa.record_batch([*part.columns, pa.array([_key(g) for g in found], pa.int64()),
                                pa.array([len(g) for g in found], pa.int64())], names=[*part.schema.names, key, n])

    fields = [T.StructField(key, T.LongType()), T.StructField(n, T.LongType())]
    return map_text(docs, text, describe, T.StructType(docs.schema.fields + fields))


def spare(n: int, percent: int = PERCENT) -> int:
    """How many of ``n`` n-grams a partner may lack."""
    return n * (100 - percent) // 100


def _with_partners(texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Keys of the classes that may have a partner, by the share of their sampled n-grams found elsewhere."""

    def sample(part: pa.RecordBatch) -> pa.RecordBatch:
        keys, grams, needs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.float32)]
        met = set()
        for found in _sets(part.column(0), size):
            key = _key(found)
            if len(found) and key not in met:
                met.add(key)
                some = found[:np.searchsorted(found, SAMPLED)]
                # without a sampled n-gram, one of no use keeps the class
                need = (len(some) - spare(len(found), percent)) / len(some) if len(some) else 0
                some = some if len(some) else np.array([key], np.int64).view(np.uint64) | SAMPLED
                keys.append(np.full(len(some), key, np.int64))
                grams.append(some)
                needs.append(np.full(len(some), max(0, need), np.float32))
        return pa.record_batch([signed(np.concatenate(grams)), pa.array(np.concatenate(keys)),
                                pa.array(np.concatenate(needs))], names=["gram", "key", "need"])

    rows = map_text(texts, "text", sample, "gram bigint, key bigint, need float")
    common = (rows.groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high"))
              .where("low <> high").select("gram", F.lit(1).alias("common")))
    return (rows.join(common, "gram", "left").groupBy("key")
            .agg(F.max("need").alias("need"), (F.count("common") / F.count("*")).alias("share"))
            .where("share >= need - 1e-5").select("key"))


def _class_sets(texts: DataFrame, size: int) -> DataFrame:
    """``(key, n, grams, parts)`` of each text; parts counts the n-grams by range of their hash."""

    def collect(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _sets(part.column(0), size)
        parts = [np.bincount((g >> np.uint64(59)).astype(np.int64), minlength=SUFFIX_PARTS) for g in found]
        return pa.record_batch([pa.array([_key(g) for g in found], pa.int64()), pa.array([len(g) for g in found], pa.int64()),
                                pa.array([g.view(np.int64) for g in found], pa.list_(pa.int64())),
                                pa.array(parts, pa.list_(pa.int64()))], names=["key", "n", "grams", "parts"])

    return map_text(texts, "text", collect, "key bigint, n bigint, grams array<bigint>, parts array<bigint>")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(gram, key, n, place, own)``: the shared n-grams in the prefix of each class, rarest first.

    ``own`` is the share of the class's n-grams that no other class has.

    N-grams that exactly the same classes have, such as those of one passage, lead
    to the same pairs.  They stand together in the order, and only the first is
    returned: a prefix that has any of them has that one.
    """
    grams = sets.select("key", "n", F.explode("grams").alias("gram"))
    found_in = (grams.groupBy("gram").agg(F.count("*").alias("classes"), F.bit_xor("key").alias("same"))
                .where("classes > 1"))
    runs = grams.join(found_in, "gram").groupBy("key", "n", "classes", "same").agg(F.count("*").alias("length"))
    each = Window.partitionBy("key")
    rare_first = each.orderBy("classes", "same").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (runs.withColumn("own", 1 - F.sum("length").over(each) / F.col("n"))
            .withColumn("place", F.col("n") - F.sum("length").over(each)
                        + F.sum("length").over(rare_first) - F.col("length"))
            .where(F.col("place") * 100 <= F.col("n") * (100 - percent))
            .select(F.xxhash64("classes", "same").alias("gram"), "key", "n", "place", "own"))


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Length and position filter on pairs that share the n-gram at places ``place_a`` and ``place_b``.

    Similar sets pass at the first n-gram that they share: all that they share then lies from there on.
    """
    rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .where(rest * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
            .select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct())


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes that are as similar as asked for."""
    side = lambda x, *columns: sets.select(F.col("key").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns))
    overlap = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0).cast("bigint"), lambda s, x: s + x)
    pairs = (pairs.join(side("a", "n", "parts"), "a").join(side("b", "n", "parts"), "b")
             .where(overlap * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b"))

    def compare(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                keep = []
                for x, y in zip(part.column(2), part.column(3)):
                    x, y = x.values.to_numpy(), y.values.to_numpy()
                    common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    send_package(pairs.sparkSession)
    return (pairs.join(side("a", "grams"), "a").join(side("b", "grams"), "b").select("a", "b", "grams_a", "grams_b")
            .mapInArrow(compare, "a bigint, b bigint"))


def similar_classes(texts: DataFrame, classes: DataFrame, percent: int = PERCENT, size: int = WORDS) -> DataFrame:
    """``(node, component)`` of all classes that have a partner.

    ``texts`` has ``id`` and ``text`` of every document, ``classes`` the ``key``
    of each class and one ``id`` that has its text.  Keys are worked out again
    from the texts: a column made by another Python step would give every task
    a second Python process.
    """
    partners = cut_lineage(_with_partners(texts.select("text"), percent, size).join(classes, "key"))
    chosen = texts.join(bounded_broadcast(partners.select("id")), "id", "left_semi").select("text")
    sets = stored(_class_sets(chosen, size).dropDuplicates(["key"]), "ngram-sets")
    prefixes = stored(_prefixes(sets, percent), "ngram-prefixes")

    # compare all classes that share a prefix n-gram with one of them: first the one with the fewest n-grams of its
    # own, as the original of many altered copies has, then any
    tried = links = None
    known = prefixes.withColumn("component", F.col("key"))
    columns = ("key", "n", "place", "component")
    for number in range(LEADER_ROUNDS):
        leader = known.groupBy("gram").agg(F.min_by(F.struct(*columns), F.struct(F.lit(0.0) if number else F.col("own"), "key")).alias("x")).select(
            "gram", *(F.col(f"x.{c}").alias(f"{c}_b") for c in columns))
        pairs = known.select("gram", *(F.col(c).alias(f"{c}_a") for c in columns)).join(leader, "gram")
        pairs = cut_lineage(_possible(pairs.where("component_a <> component_b"), percent))
        found = _verified(pairs, sets, percent)
        links = cut_lineage(found if links is None else links.union(found))
        tried = pairs if tried is None else tried.union(pairs)
        groups = components(links) if number == LEADER_ROUNDS - 1 else neighbourhoods(links)
        known = stored(prefixes.join(groups.withColumnRenamed("node", "key"), "key", "left")
                       .withColumn("component", F.coalesce("component", "key")), "ngram-groups")

    # then whatever shares an n-gram and is not connected: the largest group of an n-gram is joined with the
    # others only
    sizes = known.groupBy("gram", "component").agg(F.count("*").alias("members"))
    largest = (sizes.groupBy("gram").agg(F.max_by("component", F.struct("members", "component")).alias("largest"),
                                         F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    mixed = known.join(largest, "gram")
    side = lambda x: mixed.select("gram", "largest", *(F.col(c).alias(f"{c}_{x}") for c in ("key", "n", "place", "component")))
    rest = (side("a").where("component_a <> largest").join(side("b").drop("largest"), "gram")
            .where("component_a <> component_b and (component_b = largest or key_a < key_b)"))
    rest = _possible(rest, percent).join(tried, ["a", "b"], "left_anti")
    more = cut_lineage(_verified(rest, sets, percent))
    if more.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = PERCENT,
                    size: int = WORDS) -> DataFrame:
    """``(id, key, n_shingles, component_id)`` of every row of ``docs``.

    Two documents link when their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id that
    links reach.  A text with fewer words is one n-gram; null, empty and blank
    texts link with nothing and keep their own id.  Repeated rows are copies of
    each other.  A null id never becomes a component's id unless it has no other.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    members = cut_lineage(with_set_key(texts, "text", "key", "n_shingles", size).drop("text"))
    classes = members.where("n_shingles > 0").groupBy("key").agg(F.min("id").alias("id"))
    groups = similar_classes(texts, classes, percent, size)
    owner = classes.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    lowest = owner.groupBy("component").agg(F.min("id").alias("component_id"))
    owner = owner.join(lowest, "component").select("key", "component_id")
    return members.join(owner, "key", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns as they are.

    Documents without words and those without an id stay.
    """
    key, n = free_name(docs, "set_key"), free_name(docs, "set_size")
    first = near_duplicates(docs).where("id = component_id and n_shingles > 0").select(
        F.col("id").alias("doc_id"), F.col("key").alias(key)).distinct()
    keyed = with_set_key(docs, "text", key, n)
    judged = (F.col(n) > 0) & F.col("doc_id").isNotNull()
    kept = keyed.where(judged).join(first, ["doc_id", key], "left_semi").dropDuplicates(["doc_id", key])
    return kept.unionByName(keyed.where(~judged)).select(docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its n-gram set and its group of near duplicates."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
