"""Page frames named like furniture, the table function, and a corpus without labels. Pages are made up for these tests."""

import pytest

import corpus_pipeline
from cartpath.llm.language import in_known_language
from cartpath.llm.page_text import extract_main_text, main_text

STORY = "The old mill stood by the river for two hundred years before it burnt down. " * 3


@pytest.mark.parametrize(
    "html",
    [
        "<div class='site has-sidebar'><nav>Home</nav><article>{}</article><div class=sidebar>Links</div></div>",
        "<div class='content no-sidebar'><p>{}</p></div>",
        "<form id=aspnetForm><div class=menu>Home</div><p>{}</p><input name=q><button>Send</button></form>",
        "<div class='menu-layout'><ul class=menu><li>Home</ul><p>{}</p></div>",
        "<article>{}</article><ol class=commentlist><li>" + "I disagree with all of it. " * 40 + "</ol>",
        "<p>{}</p><div id=comments>" + "I disagree with all of it. " * 40 + "</div>",
        "<p>{}</p><div class='related-posts'>More</div><form>Your mail <input></form>",
    ],
)
def test_frames_keep_their_text_and_furniture_goes(html):
    assert main_text(html.format(STORY)) == STORY.strip()


def test_page_table_with_odd_rows(spark):
    pages = [(1, "u", f"<p>{STORY}"), (1, "u", f"<p>{STORY}"), (2, None, None), (None, "v", ""), (3, "w", "<nav>only</nav>")]
    found = extract_main_text(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")).collect()
    text = STORY.strip()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "", 0)], key=str)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_a_corpus_without_labels_stays_whole(spark):
    docs = spark.createDataFrame([(1, STORY, None, None, None), (2, None, None, None, None), (2, "", None, "s", 0)], DOCUMENTS)
    assert sorted(map(str, in_known_language(spark, docs, "").collect())) == sorted(map(str, docs.collect()))


def test_pipeline_on_unlabelled_and_empty_documents(spark, data_dir, scratch_dir):
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(i, f"Tale {i}. " + " ".join(f"word{i}x{k}" for k in range(80)), None, None, None) for i in range(6)] + [(6, None, None, None, None), (7, "", None, None, None)]
    for name, docs in (("some", rows), ("none", [])):
        folder = f"{scratch_dir}/{name}"
        spark.read.parquet(f"{scratch_dir}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
        kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
        assert kept >= {r[0] for r in docs if r[1]} and len(kept) <= len(docs)
