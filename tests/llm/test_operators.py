"""Text operators against plain definitions, over small texts made up for these tests."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartpath.llm import decontaminate, jaccard_join, language, line_chunks, packing, page_text, quality_model, quality_rules, quote_links, repeated_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, h1 long, component long, token string"
WORDS = "red green blue stone river cloud paper light north seven apple crown dance eagle flame".split()


def prose(seed: int, n: int, line: int = 12) -> str:
    picks = np.random.default_rng(seed).integers(0, 10_000, n)
    words = [WORDS[p % len(WORDS)] + str(p % 97) for p in picks]
    return "\n".join(" ".join(words[i : i + line]) for i in range(0, n, line))


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(1, 300), prose(2, 80)
    changed = base.replace(base.split()[40], "other")
    return [base, base, changed, shared + "\n" + prose(3, 200), prose(4, 90) + "\n" + shared, "", None, " \n\t", "one", "two words", "the " * 400, "é" * 300, prose(5, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return {r[0]: r for r in df.collect()}


def test_repeated_text_finds_lines_of_every_period(spark):
    lines = [(prose(400 + n, 60, 60)[: n - 1] + "\n") for n in range(1, 102)]
    docs = spark.createDataFrame([(n, line * (2 + 300 // n)) for n, line in enumerate(lines, 1)], "doc_id long, text string")
    found = rows(repeated_text.remove_repeated_text(docs))
    for n, line in enumerate(lines, 1):
        text = line * (2 + 300 // n)
        # The first string of each phase stays first, so all behind one period repeats.
        assert bytes(found[n]["kept"]).decode() == (text[:n] if len(text) >= n + 100 else text)


def test_repeated_text_matches_a_scan_of_all_strings(docs, texts, empty):
    found, seen = rows(repeated_text.remove_repeated_text(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            gone[k : k + 100] = b"\1" * 100 if part in seen else gone[k : k + 100]
            seen.add(part)
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert found[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_jaccard_components_match_all_pairs(docs, texts, empty):
    found = rows(jaccard_join.jaccard_components(docs))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if (both := len(sets[a] & sets[b])) and 100 * both >= 80 * len(sets[a] | sets[b]):
            root = [root[a] if r == root[b] else r for r in root]
    assert [found[i]["component_id"] for i in range(len(sets))] == root
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert jaccard_join.jaccard_components(empty).count() == 0


def test_tiles_find_every_link_when_cut_into_blocks():
    base = np.sort(np.random.default_rng(3).integers(0, 1 << 62, 100).astype(np.uint64))
    sets = sorted([base, base[:-3], base[:82], base[5:]], key=len)
    bits = [jaccard_join.bitmap(s) for s in sets]
    sizes = np.array([len(s) for s in sets])
    assert len(jaccard_join.tile_forest(np.arange(4), sizes, bits, 0, 80, sets)) == 3
    assert len(jaccard_join.tile_forest(np.arange(4), sizes, bits, 2, 80, sets)) >= 2


def test_contamination_marks_window_words(spark, docs, texts, empty):
    item = " ".join(texts[3].split()[5:40])
    benchmark = spark.createDataFrame([(1, item), (2, item.upper()), (3, None), (4, "two words"), (5, "never seen")], "item_id long, text string")
    found = rows(decontaminate.contamination(docs, benchmark))
    assert (found[3]["n_hit"], found[3]["items"], found[3]["contaminated"]) == (35, ["1", "2"], True)
    assert (found[9]["n_hit"], found[9]["items"]) == (2, ["4"])
    assert found[6]["n_words"] == 0 and not found[6]["contaminated"]
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert not any(r["n_hit"] for r in decontaminate.contamination(docs, benchmark.limit(0)).collect())


def test_quality_counts_and_order_free_verdict(docs, texts, empty):
    found = rows(quality_rules.quality_verdicts(docs))
    for i, text in enumerate(texts):
        w = (text or "").split()
        triples = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k, t in enumerate(zip(w, w[1:], w[2:])) if triples[t] > 1 for j in range(3)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(w), len(again))
    assert found[0]["kept"] and found[10]["base_failed"] and not found[10]["kept"]
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_repeated_line_chunks_leave_one_copy(docs, texts, empty):
    found = rows(line_chunks.drop_repeated_chunks(docs))
    assert found[0]["text"] == texts[0] and found[6]["text"] is None
    assert found[1]["n_removed"] > 0.8 * len(texts[1])
    assert 0 < found[4]["n_removed"] < len(texts[4])
    assert all(line in texts[4].split("\n") for line in found[4]["text"].split("\n"))
    assert line_chunks.drop_repeated_chunks(empty).count() == 0
    again = line_chunks.drop_repeated_chunks(docs.withColumn("n_removed", F.lit("old")))
    assert {i: r["n_removed"] for i, r in rows(again).items()} == {i: r["n_removed"] for i, r in found.items()}


@pytest.mark.parametrize("lines", [1, 2, 3, 4, 6, 8])
def test_repeated_passages_of_few_lines_go_whole(spark, lines):
    shared = [prose(100 + i, 30 * lines, 30) for i in range(10)]
    around = [prose(200 + i, 120, 30) for i in range(40)]
    made = [f"{around[2 * i]}\n{shared[i % 10]}\n{around[2 * i + 1]}" for i in range(20)]
    found = rows(line_chunks.drop_repeated_chunks(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    for i in range(20):
        gone = i >= 10 and lines > 1
        assert found[i]["text"] == (f"{around[2 * i]}\n{around[2 * i + 1]}" if gone else made[i])


def test_packing_keeps_every_token_once(docs, texts, empty):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    cache = packing.TokenCache(path)
    for text in ["Don't stop!", "İstanbul éte\x1cx", "<|endoftext|> a<|b", "x y 12½", texts[0]]:
        assert np.frombuffer(cache.ids(text), "<u4").tolist() == cache.tokenizer.encode(text, add_special_tokens=False).ids
    packed = packing.pack_pieces(packing.token_pieces(docs, path)).toPandas().sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (packed["offset"] == before).all() and packed.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS
    assert packed["doc_id"].nunique() == len(texts)
    assert packing.pack_pieces(packing.token_pieces(empty, path)).count() == 0


def test_packing_is_close_to_the_bound():
    lengths = np.random.default_rng(2).lognormal(6, 1, 20_000).astype(np.int64).clip(1, 4096)
    sequence, _ = packing.pack(lengths)
    assert len(set(sequence)) <= 1.005 * lengths.sum() / 4096 + 1


def test_language_model_on_held_out_rows(spark, data_dir, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train_language_model(docs.where(~language.held_out(2, 4)))
    found = language.identify_language(docs.where(language.held_out(2, 4)), model).join(docs, "doc_id")
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert model.predict(None) == model.predict("123 !") == ("und", 0.0)
    assert language.train_language_model(empty).predict("text") == ("und", 0.0)


def test_language_stage_keeps_one_language_and_drops_unknown_ones(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    english = docs.where("lang = 'en'").limit(50)
    assert language.in_known_language(spark, english, "").count() == 50
    foreign = ["Το κείμενο αυτό είναι γραμμένο σε άλλη γλώσσα", "这是一个用另一种语言写的文本", "Этот текст написан на другом языке"]
    mixed = docs.where("lang is not null").unionByName(spark.createDataFrame([(-i, t, None) for i, t in enumerate(foreign, 1)], docs.schema))
    kept = language.in_known_language(spark, mixed, "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() > 0.99 * docs.where("lang is not null").count()


def test_rule_ensemble_on_held_out_labels(spark, data_dir, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labelled = quality_model.text_statistics(docs).join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    model = quality_model.train_rule_ensemble(labelled.where(~language.held_out(0, 5)))
    right = (model.score() >= 0.3).cast("int") == F.col("quality")
    assert labelled.where(language.held_out(0, 5)).agg(F.avg(right.cast("int"))).first()[0] > 0.95
    assert quality_model.train_rule_ensemble(labelled.limit(0)).intercept == 0


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<br><p>x<div class='ad'>Buy</div><p>y</article><footer>f</footer>", "A & B One two x y"),
        ("<div class=sidebar>s</div><div>" + "long text " * 20 + "</div><script>var a='<p>'</script>", ("long text " * 20).strip()),
        ("<p", ""),
        ("<p>" + "first part " * 20 + "<div class=ad><p>Buy<p>this<p>now</div><p>" + "second " * 20, ("first part " * 20 + "second " * 20).strip()),
        ("<html><head><title>t</title><body><p>Story", "Story"),
        ("<head><meta charset=utf-8><title>t</title><p>Story", "Story"),
        ("<head><title>t</title>Story", "Story"),
        ("<article><p class=ad>Buy<p>Story <b>goes</b> on<ul><li class=menu>Home<li>Item</ul><ul><li class=menu>Home</ul>End</article>", "Story goes on Item End"),
        ("<article><div><span class=ad>Buy</div><table><tr class=promo><td>Buy<tr><td>Cell</table><b><div class=ad>Buy</b> more</div>End", "Cell End"),
    ],
)
def test_main_text(html, text):
    assert page_text.main_text(html) == text


def test_quotes_link_replies(spark):
    mail = [
        (1, 1, "a", "Shall we meet?"), (2, 2, "b", "> Shall we  meet?\nYes"), (3, 3, "a", "> > shall we meet?\n> Yes\nGood"),
        (4, 4, "c", "Any news?"), (5, 5, "d", "> Any news?\nYes"), (6, 6, "c", "> > Any news?\n> Yes\nThanks"), (7, 7, "e", "> unknown\nhm"), (8, 8, "e", None),
    ]
    found = rows(quote_links.link_replies(spark.createDataFrame(mail, "message_id long, sent long, author string, text string")).select("message_id", "parent_id", "conversation_id", "depth", "text"))
    assert [tuple(found[i])[1:4] for i in range(1, 9)] == [(None, 1, 0), (1, 1, 1), (2, 1, 2), (None, 4, 0), (4, 4, 1), (5, 4, 2), (None, 7, 0), (None, 8, 0)]
    assert found[3]["text"] == "Good"


def test_trimmed_and_interleaved_quotes_link_replies(spark):
    # Mail made up for this test.
    mail = [
        (1, 1, "a", "Hello all\nShall we meet?\nBring the maps"), (2, 2, "b", "Hello all\nThe hall is free\nIt has a stove"),
        (3, 3, "c", "> Shall we meet?\nYes"), (4, 4, "d", "> Bring the maps\nI will\n> The hall is free\n> It has a stove\nFine"), (5, 5, "e", "> Never said\nhm"),
    ]
    found = rows(quote_links.link_replies(spark.createDataFrame(mail, "message_id long, sent long, author string, text string")).select("message_id", "parent_id", "conversation_id", "depth"))
    assert [tuple(found[i])[1:] for i in range(1, 6)] == [(None, 1, 0), (None, 2, 0), (1, 1, 1), (2, 2, 1), (None, 5, 0)]


def test_a_long_chain_of_answers_is_one_conversation(spark):
    mail = [(i, i, "a", f"> word {i - 1}\nword {i}" if i else "word 0") for i in range(70)]
    found = quote_links.link_replies(spark.createDataFrame(mail, "message_id long, sent long, author string, text string"))
    assert sorted((r["depth"], r["conversation_id"]) for r in found.collect()) == [(i, 0) for i in range(70)]
    assert quote_links.link_replies(spark.createDataFrame([], "message_id long, sent long, author string, text string")).count() == 0
