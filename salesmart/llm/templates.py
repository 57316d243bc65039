"""Dropping lines that recur across documents, by log templates.

Licence notes, banners and footers come back in many documents with a few
fields changed.  As in a log parser, lines are sorted by a tree of fixed depth:
the number of tokens, then the leading tokens, with digits generalised.  Within
a leaf, tokens that many lines have at the same place are the template; the
rest are its fields.

Near copies of one document share most of their lines, which must stay in the
copy that is kept.  So a group of copies counts as one document: each counts by
one over the number of documents that have the rarer parts of its text too.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import free_name
from salesmart.session import bounded_broadcast, cut_lineage
from salesmart.sources.tables import read_table

LEADING_TOKENS = 3
MIN_TOKENS = 3
MIN_DOCUMENTS = 10
LONG_TOKENS = 20  # unrelated documents do not have lines of this length in common by chance
MIN_DOCUMENTS_LONG = 3
PART_TOKENS = 8
OWN_PART = 0.3  # copies may differ in less than this part of their text
MIN_CONSTANT = 0.6
FIELD = "<*>"


def _generalised(text: Column) -> Column:
    return F.regexp_replace(text, r"[^ ]*[0-9][^ ]*", FIELD)


def _lines(docs: DataFrame) -> DataFrame:
    """``(id, line, leaf, least)`` for the distinct lines of each document; ``least`` documents must have a template."""
    exploded = docs.select("id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lead = _generalised(F.substring_index("line", " ", LEADING_TOKENS))
    least = F.when(tokens >= LONG_TOKENS, MIN_DOCUMENTS_LONG).otherwise(MIN_DOCUMENTS)
    return exploded.where(tokens >= MIN_TOKENS).select("*", F.xxhash64(tokens, lead).alias("leaf"), least.alias("least"))


def _copies(docs: DataFrame) -> DataFrame:
    """``(id, copies)``: how many documents share all but the rarest ``OWN_PART`` of each one's text.

    Copies differ in single words, so a line is found again by its first or by its last tokens.
    """
    lines = docs.select("id", F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").select(
        "id", F.length("line").alias("size"),
        F.xxhash64(F.lit(0), F.substring_index("line", " ", PART_TOKENS)).alias("head"),
        F.xxhash64(F.lit(1), F.substring_index("line", " ", -PART_TOKENS)).alias("tail"))
    shared = cut_lineage(lines.select("id", F.explode(F.array("head", "tail")).alias("part")).groupBy("part")
                         .agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"))
                         .where("a <> b").select("part", "n"))
    rows = shared.count()
    for end in ("head", "tail"):
        found = shared.select(F.col("part").alias(end), F.col("n").alias(f"n_{end}"))
        lines = lines.join(bounded_broadcast(found, known_rows=rows), end, "left")
    n = F.coalesce(F.greatest("n_head", "n_tail"), F.lit(1))
    return lines.groupBy("id").agg(F.percentile(n, OWN_PART, F.col("size")).alias("copies"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``(id, line_hash)`` of the lines in ``docs`` (``id``, ``text``) whose template recurs."""
    lines = _lines(docs)
    leaves = lines.groupBy("leaf", "least").agg(F.count("*").alias("n")).where("n >= least").select("leaf")
    met = cut_lineage(lines.join(bounded_broadcast(cut_lineage(leaves)), "leaf")
                      .withColumn("line_hash", F.xxhash64("line")))

    # a token is part of the template if enough documents have it at its place in the leaf
    distinct = met.groupBy("leaf", "least", "line_hash").agg(F.first("line").alias("line"), F.count("*").alias("n"))
    tokens = distinct.select("leaf", "least", "line_hash", "n",
                             F.posexplode(F.split(_generalised(F.col("line")), " ")).alias("at", "token"))
    fixed = (tokens.groupBy("leaf", "least", "at", "token").agg(F.sum("n").alias("uses"))
             .where("uses >= least").select("leaf", "at", "token", F.lit(1).alias("fixed")))
    template = F.transform(F.array_sort(F.collect_list(F.struct(
        "at", F.when(F.col("fixed") == 1, F.col("token")).otherwise(FIELD).alias("token")))), lambda t: t["token"])
    constant = F.avg(F.when((F.col("fixed") == 1) & (F.col("token") != FIELD), 1.0).otherwise(0.0))
    parsed = (tokens.join(fixed, ["leaf", "at", "token"], "left").groupBy("leaf", "line_hash")
              .agg(F.xxhash64(template).alias("template"), constant.alias("constant"))
              .where(F.col("constant") >= MIN_CONSTANT).select("leaf", "line_hash", "template"))

    uses = cut_lineage(met.select("id", "leaf", "least", "line_hash").join(parsed, ["leaf", "line_hash"]))
    often = (uses.groupBy("leaf", "least", "template").agg(F.count("*").alias("n"))
             .where("n >= least").select("leaf", "template"))
    uses = cut_lineage(uses.join(often, ["leaf", "template"]))
    holders = bounded_broadcast(cut_lineage(uses.select("id").distinct()))
    wide = (uses.select("leaf", "least", "template", "id").distinct().join(_copies(docs.join(holders, "id", "left_semi")), "id")
            .groupBy("leaf", "least", "template").agg(F.sum(1 / F.col("copies")).alias("originals"))
            .where(F.col("originals") >= F.col("least") - 1e-6).select("leaf", "template"))
    return uses.join(wide, ["leaf", "template"]).select("id", "line_hash")


def drop_recurring_lines(docs: DataFrame, dropped: str | None = None) -> DataFrame:
    """``docs`` without the lines whose template recurs across documents, in all other columns as they are.

    Column ``dropped``, if named, gets the number of lines removed.  Every row
    stays: a text that loses all lines becomes empty, null stays null.  Lines
    of fewer than three tokens are never dropped.  Rows that share an id are
    cleaned alike and count as one document; those without one are told apart by their text.
    """
    key, gone = free_name(docs, "line_owner"), free_name(docs, "recurring")
    own = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    found = (recurring_lines(docs.select(own.alias("id"), F.col("text").alias("text")))
             .groupBy("id").agg(F.collect_set("line_hash").alias(gone)).withColumnRenamed("id", key))
    lines = F.split(F.col("text"), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col(gone), F.xxhash64(line)))
    cleaned = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.withColumn(key, own).join(found, key, "left")
    columns = [cleaned.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != dropped]
    if dropped:
        columns.append(F.when(F.col(gone).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias(dropped))
    return joined.select(columns)


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without recurring lines, and how many it lost."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, "n_dropped")
