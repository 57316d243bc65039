"""Quality rules with more languages than the driver holds."""

import random

from salesmart.llm import divergence

DOCUMENTS = "doc_id bigint, text string, lang string, histogram string"


def test_every_language_has_its_own_reference(spark):
    """Made-up languages, each with its own words; the last documents are in another language than they say."""
    draw = random.Random(2)

    def words(n):
        return ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(n)]

    common = [words(30) for _ in range(12)]
    rows = [(n * 100 + i, " ".join(draw.choices(common[n], k=120)) + ".", f"l{n:02d}", "x") for n in range(12) for i in range(10)]
    rows += [(5000 + n, " ".join(draw.choices(common[n - 1], k=120)), f"l{n:02d}", None) for n in (5, 11)]
    rows += [(6000, " ".join(draw.choices(common[0], k=120)), None, None), (6001, "short", "rare", None)]
    limits = divergence.QualityLimits(nearest_of=3)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    references = divergence.language_references(docs, limits=limits)
    assert len(references.shared) == 3 and references.others.count() == 10
    judged = divergence.judge_quality(docs, references, limits=limits)
    assert judged.columns == [*docs.columns, "quality"]
    kept = {r.doc_id: r.quality.kept for r in judged.collect()}
    assert [i for i, k in kept.items() if not k] == [5005, 5011, 6001]
