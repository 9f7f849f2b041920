"""Benchmark passages in documents against a scan of every window, on small made-up texts."""

import random
import re

from cartpath.llm.decontaminate import contamination


def words(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def plain(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        all_words = words(item_text)
        size = min(window, len(all_words))
        for part in {tuple(all_words[i : i + size]) for i in range(len(all_words) - size + 1)} if size else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) == part:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_hits_equal_a_scan_of_every_window(spark):
    draw = random.Random(11)
    # Few different words, so windows repeat, overlap and hold one word several times.
    made = lambda n: " ".join(draw.choice(["red", "Blue", "été", "7", "sea"]) for _ in range(n))
    items = [(1, made(9)), (2, made(3)), (3, made(2)), (4, ""), (5, None), (10, "ÉTÉ, Blue!"), (11, "never seen")]
    texts = [made(n) for n in (1, 2, 3, 5, 40, 200)] + [None, "", " .\n", "x " * 300 + items[0][1], items[0][1] + "-" + items[1][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in contamination(docs, benchmark, window=4).collect()}
    assert found == {i: plain(t, items, 4) for i, t in enumerate(texts)}
