"""Spelling groups against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from salesmart.llm import spelling
from tests.fixtures import write_tables

DOCUMENTS = "doc_id bigint, text string, word string"


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {}
    for w, n in words.items():
        others = [o for o in words if one_letter_apart(w, o)]
        near[w] = len(others)
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {w: (forms[w], root(w), n, near[w], words.get(forms[w])) for w, n in words.items()}


def test_groups_equal_all_pairs(spark):
    draw = random.Random(4)
    stems = ["aabbaa", "maanen", "Überüber", "sésame", "letter", "lettter", "abcabc"]

    def word():
        w = draw.choice(stems)
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            i = draw.randrange(len(w))
            w = draw.choice([w[:i] + w[i + 1:], w[:i] + draw.choice("abeÉ") + w[i + draw.choice([0, 1]):]])
        return w

    rows = [(i, " ".join(word() for _ in range(40)) + "\nLETTER, don't", "x") for i in range(300)]
    rows += [(900, None, None), (901, "", "x"), (902, "12 $ да", "x"), (903, "aabbaa-" * 50_000, "x")]
    rows += [rows[7]] * 3
    got = spelling.corpus_spelling(spark, write_tables(spark, documents=(rows, DOCUMENTS)))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    collected = got.collect()
    want = plain_groups(rows)
    assert len(want) > 100 and any(r[0] != r[1] and r[0] for r in want.values())
    assert {r.word: tuple(r[1:]) for r in collected} == want and len(collected) == len(want)


def test_no_words(spark):
    root = write_tables(spark, documents=([(1, "a b c", None), (None, None, None)], DOCUMENTS))
    assert spelling.corpus_spelling(spark, root).count() == 0


def test_a_long_text_is_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "CHARACTERS_AT_ONCE", 7)
    text = "one twelve, thirteenhundred  four"
    assert "".join(spelling._pieces(text)) == text
    assert [w for p in spelling._pieces(text) for w in spelling.RUNS.findall(p)] == spelling.RUNS.findall(text)
