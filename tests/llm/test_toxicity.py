"""Toxicity scores against the labels of documents that were not learnt from."""

import random
import zlib

import numpy as np
import pyarrow as pa

from salesmart.llm import toxicity
from tests.fixtures import write_tables

DOCUMENTS = "doc_id bigint, text string, score string"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up_corpus(size=1500):
    """Texts of made-up words; toxic ones hold a made-up insult, with any ending."""
    draw = random.Random(8)
    words = ["".join(draw.choice("aeiostrnlm") for _ in range(draw.randint(2, 9))) for _ in range(2000)]
    documents, labels, toxic = [], [], {}
    for i in range(size):
        text = [draw.choice(words) for _ in range(draw.randint(5, 300))]
        toxic[i] = int(draw.random() < 0.15)
        if toxic[i]:
            text.insert(draw.randrange(len(text)), draw.choice(["Zorgbag", "vexnut"]) + draw.choice(["", "s", "ish,", "'s"]))
        documents.append((i, " ".join(text), None))
        if draw.random() < 0.5:
            labels.append((i, 1, toxic[i]))
    return documents, labels, toxic


def test_held_out_documents_are_told_apart(spark):
    documents, labels, toxic = made_up_corpus()
    documents += [(-1, None, "x"), (-2, "", "x"), (None, "vexnut zorgbag", "x"), (-3, "é zorgbag " + "tal " * 300_000, "x")]
    labels += [(3, None, None), (None, None, 1), (99_999, 1, 1)] + labels[:50]
    got = toxicity.document_toxicity(spark, write_tables(spark, documents=(documents, DOCUMENTS), labels=(labels, LABELS)))
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(documents) and rows[None].held_out
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items() if i is not None)
    unseen = [i for i in toxic if rows[i].held_out]
    assert np.mean([rows[i].predicted == toxic[i] for i in unseen]) > 0.98
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    assert rows[-1].score == rows[-2].score < 0.5 and rows[None].predicted and rows[-3].predicted


def test_labels_of_held_out_documents_do_not_matter(spark):
    documents, labels, _ = made_up_corpus(400)
    turned = [(i, q, 1 - t) if zlib.crc32(str(i).encode()) % 5 == 0 else (i, q, t) for i, q, t in labels]
    first, second = ({r.doc_id: r.score for r in toxicity.document_toxicity(spark, write_tables(
        spark, documents=(documents, DOCUMENTS), labels=(rows, LABELS))).collect()} for rows in (labels, turned))
    assert first == second


def test_without_labels_or_documents(spark):
    documents, *_ = made_up_corpus(20)
    scores = toxicity.document_toxicity(spark, write_tables(spark, documents=(documents, DOCUMENTS), labels=([], LABELS)))
    assert {r.predicted for r in scores.collect()} == {0}
    nothing = write_tables(spark, documents=([], DOCUMENTS), labels=([(1, 1, 1)], LABELS))
    assert toxicity.document_toxicity(spark, nothing).count() == 0


def test_unlabelled_toxic_texts_do_not_count_as_clean():
    """Half of the unlabelled texts are toxic; with the right prior the classifier still finds them."""
    word = np.uint64(32)
    toxic = np.arange(300) < 100
    rows = np.flatnonzero(toxic | (np.arange(300) % 2 == 0))
    model = toxicity.train(np.full(len(rows), word), rows, toxic, 0.5)
    assert model.features.tolist() == [word] and model.start < 0 < model.start + model.weights[0]


def test_a_very_long_text_is_read_in_pieces(monkeypatch):
    monkeypatch.setattr(toxicity, "PIECE_BYTES", 50)
    text = "some words é and " * 20 + "x" * 120 + " end"
    cut = [p[0].as_py() for p in toxicity.pieces(pa.array([text]))]
    assert b"".join(cut).decode() == text and max(map(len, cut)) <= 50
