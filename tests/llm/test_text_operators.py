"""Text operators against brute force on small rows, odd rows included.  All texts are made up for the tests."""

import hashlib
import math
import os
import random
import time
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import benchmarks, divergence, html, jaccard, passages, templates, text, urls

DOCS = "doc_id bigint, text string, lang string, key string, row bigint"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def words(rng, n):
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(4000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = [words(rng, n) for n in (3, 60, 80, 200, 400)]
    near = base[3].split()
    near[10] = near[150] = "changed"
    more = [base[3], " ".join(near), base[1] + "\n" + base[2], base[2] + " " + base[4], None, "", " \n\t ", "a",
            "é" * 60 + " " + base[1], base[4].upper(), "x" * 120, "x" * 90, base[0]]
    return dict(enumerate(base + more))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "k", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[1]], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    owner = {i: i for i in texts}
    for _ in texts:
        for a, b in combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                owner[a] = owner[b] = min(owner[a], owner[b])
    rows = jaccard.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(sets[i]), owner[i]) for i in texts}
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in texts if owner[i] == i)
    assert jaccard.near_duplicates(nothing).count() == 0


def test_near_duplicates_need_one_python_process_a_task(docs, monkeypatch):
    inputs = []

    def noted(df, *rest):
        inputs.append(df._jdf.queryExecution().toString())
        return text.map_text(df, *rest)

    monkeypatch.setattr(jaccard, "map_text", noted)
    jaccard.near_duplicates(docs).collect()
    assert len(inputs) == 3
    assert not [plan for plan in inputs if "MapInArrow" in plan]


def test_repeated_passages_equal_all_strings(docs, texts, nothing):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        raw = (t or "").encode()
        strings = [raw[p:p + 50] for p in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for p, s in enumerate(strings):
            if s in seen:
                gone[p:p + 50] = b"\1" * 50
        seen.update(strings)
        left = bytes(c for c, g in zip(raw, gone) if not g)
        runs = sum(1 for run in bytes(gone).split(b"\0") if run)
        expected[i] = (len(raw), sum(gone), runs, hashlib.sha256(left).hexdigest())
    rows = passages.remove_repeats(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    assert passages.remove_repeats(nothing).count() == 0


def test_only_pieces_that_differ_at_a_shared_anchor_are_compared():
    # piece 1 is in three groups, 2 and 3 share an anchor, 4 stands alone, 5 and 6 are in one document only
    rows = [(10, 1, 0, 7), (10, 1, 1, 5), (10, 1, 2, 9), (20, 2, 0, 4), (20, 3, 1, 6), (20, 3, 1, 8), (20, 3, 2, 8),
            (30, 4, 0, 1), (40, 5, 0, 2), (40, 6, 0, 2)]
    anchor, key, group, low = (np.array(c) for c in zip(*rows))
    told = passages.settle(anchor.astype(np.uint64), key.astype(np.uint64), group, low)
    assert sorted(zip(*(c.tolist() for c in told))) == [
        (0, 1, True), (0, 2, False), (1, 3, False), (2, 1, True), (2, 3, True)]


def test_shuffle_files_go_when_a_result_is_stored(spark):
    files = lambda: {f for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
                     .getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = files()
    assert text.stored(spark.range(100_000).repartition(4, "id"), "numbers").count() == 100_000
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert spark.conf.get(setting) == "false"
    for _ in range(50):
        left = [f for f in files() - before if f.endswith(".data") and os.path.getsize(f) > 1000]
        if not left:
            break
        time.sleep(0.1)
    assert not left


def test_quality_measures(docs, texts, nothing):
    judged = divergence.judge_quality(docs, divergence.language_references(docs))
    rows = {r["doc_id"]: r["quality"] for r in judged.collect()}
    assert rows[0]["n_words"] == 3 and rows[0]["base_failed"] and not rows[9]["kept"]
    for i, text in texts.items():
        found = (text or "").split()
        windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(found), len(repeated))
    assert divergence.keep_good(nothing).columns == nothing.columns


def test_benchmark_items_are_found(spark, docs, nothing):
    rng = random.Random(3)
    item = words(rng, 25)
    table = spark.createDataFrame([(1, item), (2, words(rng, 40)), (3, None), (None, item), (4, "")], "item_id long, text string")
    leaky = spark.createDataFrame([(100, f"{words(rng, 31)} {item.upper()}\n{words(rng, 9)}", "en", "", 1)], DOCS)
    found = benchmarks.find_items(docs.union(leaky), table).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"]) for r in found] == [(100, 1, 31)]
    assert benchmarks.drop_contaminated(docs.union(leaky), table).count() == docs.count()
    assert benchmarks.find_items(nothing, table).count() == 0


def test_item_search_takes_little_memory(spark, docs, monkeypatch):
    rng, peaks = random.Random(3), []
    batch = pa.record_batch([pa.array(range(300), pa.int64()), pa.array([words(rng, 600) for _ in range(300)])],
                            names=["doc_id", "text"])

    def measured(df, column, function, *rest):
        tracemalloc.start()
        for part in text.slices(batch, column, *rest[1:]):
            function(part)
        peaks.append(tracemalloc.get_traced_memory()[1] / 1e6)
        tracemalloc.stop()
        return text.map_text(df, column, function, *rest)

    monkeypatch.setattr(benchmarks, "map_text", measured)
    table = spark.createDataFrame([(1, words(rng, 40))], "item_id bigint, text string")
    assert benchmarks.find_items(docs, table).count() == 0
    assert peaks[0] < 60


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = {i: [f"w{rng.randrange(4000)}" for _ in range(64 + 40 * (i % 4))] for i in range(20)}
    rows = []
    for i, item in items.items():
        # made-up near copy: one word in fifty is changed, evenly spaced
        edited = [f"changed{at}" if at % 50 == 25 else word for at, word in enumerate(item)]
        rows.append((i, f"{words(rng, 30 + i)} {' '.join(edited)} {words(rng, 40)}", "en", "", 1))
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = benchmarks.find_items(spark.createDataFrame(rows, DOCS), table).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(i, i, 30 + i) for i in items}


def test_recurring_lines_go_and_copies_stay(spark, nothing):
    rng = random.Random(5)
    own = ["\n".join(words(rng, 12) for _ in range(1 + i % 7)) for i in range(30)]
    rows = [(i, f"{t}\nPrinted on page {i} of the archive", "en", "", 1) for i, t in enumerate(own)]
    copies = [(100 + i, own[6], "en", "", 1) for i in range(20)]
    table = spark.createDataFrame(rows + copies + [(200, None, None, None, None)], DOCS)
    cleaned = {r["doc_id"]: r["text"] for r in templates.drop_recurring_lines(table).collect()}
    assert cleaned == {**dict(enumerate(own)), **{100 + i: own[6] for i in range(20)}, 200: None}
    assert templates.drop_recurring_lines(nothing).count() == 0


def test_large_groups_of_near_copies_keep_their_lines(spark):
    rng = random.Random(6)
    notice = "This notice stands below every page of the archive"
    letters = str.maketrans("0123456789", "abcdefghij")
    original = [words(rng, 25).translate(letters) for _ in range(20)]
    texts = {}
    for i in range(150):
        # made-up near copies: single words are changed, lines are joined or left out
        lines = [line.split() for line in original]
        for _ in range(6):
            rng.choice(lines)[rng.randrange(25)] = f"changed{rng.randrange(9999)}"
        texts[i] = "\n".join(" ".join(line) for line in lines[:20 - i % 4]).replace("\n", " ", i % 7)
    pages = {1000 + i: "\n".join(words(rng, 12) for _ in range(3)) for i in range(12)}
    rows = [(i, f"{t}\n{notice}", "en", "", 1) for i, t in (texts | pages).items()]
    cleaned = {r["doc_id"]: r["text"] for r in templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert cleaned == texts | pages


def test_long_passages_and_notices_of_equal_pages_go(spark):
    rng = random.Random(9)
    letters = str.maketrans("0123456789", "abcdefghij")
    passage, *own = ["\n".join(words(rng, 30).translate(letters) for _ in range(n)) for n in (1, 3, 4, 5, 6)]
    notice = "This notice stands below every page of the archive"
    pages = ["\n".join(" ".join(f"{rng.randrange(10 ** 5):05}" for _ in range(20)) for _ in range(3)) for _ in range(30)]
    rows = [(i, f"{t}\n{passage}") for i, t in enumerate(own[:3])] + [(10 + i, f"{t}\n{notice}") for i, t in enumerate(pages)]
    copies = [(100 + i, own[3]) for i in range(5)]
    table = spark.createDataFrame([(i, t, "en", "", 1) for i, t in rows + copies], DOCS)
    cleaned = {r["doc_id"]: r["text"] for r in templates.drop_recurring_lines(table).collect()}
    assert cleaned == dict(enumerate(own[:3])) | {10 + i: t for i, t in enumerate(pages)} | dict(copies)


def test_page_text(spark):
    page = ("<html><body><nav>Menu</nav><div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1><p>One<br>two"
            "<p><b>three</b></p><div id=comments>First!</div></article><footer>End</footer><script>'</p>'</script>")
    table = spark.createDataFrame([(1, "http://a.org/1", page), (2, None, None), (3, "x", "plain  text")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html.extract_text(table).collect()}
    assert found == {1: "A & B\nOne two\nthree", 2: "", 3: "plain text"}
    # a line that every page of a host has, at its place, belongs to the template
    pages = spark.createDataFrame([(i, f"http://b.org/{i}", f"<article><p>Text {i}</p><div>Share</div></article>")
                                   for i in range(25)], table.schema)
    assert {r["text"] for r in html.extract_text(pages).collect()} == {f"Text {i}" for i in range(25)}


def test_templates_without_telling_names(spark):
    """Made-up pages whose parts have no telling names."""
    page = lambda i: (f"<div class=q1>Buy our mugs</div><div class=q2><h2>Summary</h2><div class=q3><p>Text {i}</p>"
                      f"<p>We thank all readers.</p></div><div class=q4><p>Write to us</p></div></div>")
    rows = [(i, f"http://c.org/{i}", page(i)) for i in range(8)] + [(6, "http://c.org/6", page(6))]
    odd = [(90, "http://c.org/90", None), (91, "http://c.org/91", ""), (92, "http://c.org/92", "<h1>Not found</h1>")]
    table = spark.createDataFrame(rows + odd, "page_id long, url string, html string").selectExpr(
        "*", "'x' template", "1 host", "2 text")
    found = html.extract_text(table)
    assert found.columns == ["page_id", "url", "html", "template", "host", "text"]
    assert sorted((r["page_id"], r["text"]) for r in found.collect()) == sorted(
        [(i, f"Summary\nText {i}\nWe thank all readers.") for i, _, _ in rows] + [(90, ""), (91, ""), (92, "Not found")])
    assert html.extract_text(table.where("false")).count() == 0


def test_broken_pages_take_linear_time():
    """Made-up markup: unclosed tags and quotes, stray end tags."""
    script = "<p>a</p><script>if (a<b && \"it's\") x</script><p title='>'>b</p>"
    assert html.main_text(script) == "a\nb"
    started = time.monotonic()
    for broken in ("<div class='a' " * 70_000, "<div>" * 100_000 + "</x>" * 100_000, "<a '\">" * 150_000, "<!" * 500_000):
        html.main_text(broken)
    assert time.monotonic() - started < 30


def test_urls(spark):
    rules = (("block", "net", "/"), ("allow", "example.net", "/en/"))
    pages = spark.createDataFrame([(1, "http://a.Example.net/en/1"), (2, "http://example.net/de"), (3, None), (4, "no"),
                                   (5, "https://www.bad.org/x.html#top"), (6, "http://bad.org/y")], "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.org/x/",), (None,), ("http://bad.org/x",)], "url string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, listed, rules).collect()}
    assert found == {1: ("a.example.net", "example.net/en/", "allow"), 2: ("example.net", "net/", "block"),
                     3: ("", None, "allow"), 4: ("", None, "allow"), 5: ("www.bad.org", None, "block"),
                     6: ("bad.org", None, "allow")}
