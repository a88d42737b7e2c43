"""Trained operators, vector search, page text and the whole pipeline, on made-up rows."""

from __future__ import annotations

import random
import re
import time

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import html_text, neighbours, quality, queries, toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "ll")]


def test_toxicity_separates_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert len(scored) > 500
    assert (scored.predicted == scored.toxic).mean() > 0.97
    assert scored[scored.toxic == 1].score.mean() > scored[scored.toxic == 0].score.mean() + 0.6


def test_machine_learns_pairs_of_terms():
    """Made-up texts: an insult or a group alone is fine, both together are not."""
    rng = random.Random(4)
    terms, labels = [], []
    for _ in range(3000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(WORDS, k=20) + ["blockhead"] * insult + ["martians"] * group
        terms.append(np.sort(np.fromiter(toxicity.hashed_terms(" ".join(words)), np.uint32)))
        labels.append(int(insult and group))
    model = toxicity.fit(terms, np.array(labels), share=0.25)
    plain = " ".join(WORDS[:15])
    assert model.score(f"{plain} Blockhead, {plain} MARTIANS!") > 0.9
    assert max(model.score(text) for text in (f"{plain} blockhead", f"{plain} martians", plain, "", None)) < 0.3


def test_machine_learns_pairs_whose_words_say_nothing_alone():
    """Made-up texts: insult and group together or neither of them is toxic, one of them alone is not."""
    rng = random.Random(5)
    terms, labels = [], []
    for _ in range(3000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(WORDS, k=20) + ["blockhead"] * insult + ["martians"] * group
        terms.append(np.sort(np.fromiter(toxicity.hashed_terms(" ".join(words)), np.uint32)))
        labels.append(int(insult == group))
    model = toxicity.fit(terms, np.array(labels), share=0.5)
    plain = " ".join(WORDS[:15])
    assert min(model.score(text) for text in (f"{plain} blockhead martians", plain)) > 0.9
    assert max(model.score(text) for text in (f"{plain} blockhead", f"{plain} martians")) < 0.1


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "")], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id BIGINT, toxic INT")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert len(scores) == 3 and all(0 <= row.score < 0.5 for row in scores)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn_toxicity(docs.limit(0), labels.limit(0))).count() == 0


def test_quality_beats_each_view_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scored = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    right = {name: ((scored[name] >= 0.5) == scored.quality).mean() for name in ("score", "content_score", "metadata_score")}
    assert right["score"] > 0.96 and right["score"] >= max(right.values()) - 0.005


def test_views_teach_each_other():
    """Made-up views: labels are few, and only the other view can tell the weak view's documents apart."""
    rng = np.random.default_rng(1)
    truth = rng.integers(0, 2, 4000)
    strong = truth[:, None] * 4 + rng.normal(0, 1, (4000, 1))
    weak = np.column_stack([truth * 1.0 + rng.normal(0, 1, 4000), rng.normal(0, 1, (4000, 20)).T[0]])
    views, others = (strong[:40], weak[:40]), (strong[40:], weak[40:])
    model = quality.co_train(views, truth[:40], lambda teachers, models: quality.lent_slopes(teachers, models, others))
    together = model.scores(strong, weak)[2]
    assert ((together >= 0.5) == truth).mean() > 0.95


def test_quality_uses_every_unlabelled_document(spark):
    """The sums that Spark adds up over many tasks are those over all rows at once."""
    rng = np.random.default_rng(2)
    widths = 3, 2
    views = tuple(rng.normal(0, 2, (5000, width)) for width in widths)
    models = [quality.fit_logistic(view, (view[:, 0] > 0).astype(int)) for view in views]
    features = spark.createDataFrame(list(zip(*(view.tolist() for view in views), strict=True)), "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>")
    got = quality.sums_over(features.repartition(7), widths)(models, models)
    for own, want in zip(got, quality.lent_slopes(models, models, views), strict=True):
        assert own[2] == want[2] > 1000
        assert np.allclose(own[0], want[0]) and np.allclose(own[1], want[1])


def test_quality_of_odd_rows(spark):
    """Null, empty, long and repeated texts; without labels every score is 0.5."""
    rows = [(n // 2 or None, text, None, None) for n, text in enumerate([None, "", " ", "word " * 50_000, "fine text", "fine text", "a\n" * 9])]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    labels = spark.createDataFrame([(n, None) for n in (1, 2, None)], "doc_id BIGINT, quality INT")
    for none in (labels, labels.limit(0)):
        scored = quality.score_quality(docs, quality.learn_quality(docs, none)).collect()
        assert len(scored) == len(rows) and {row.score for row in scored} == {0.5}
    assert quality.score_quality(docs.limit(0), quality.learn_quality(docs.limit(0), labels)).count() == 0


def brute_force(rows: list[tuple], asked: set[int], k: int) -> dict[int, list[tuple]]:
    def valid(v):
        return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    rows = [(i, np.array(v, np.float64)) for i, v in rows if i is not None and valid(v)]
    return {
        i: sorted((-float((v * w).sum()), j) for j, w in rows if j != i and len(w) == len(v))[:k]
        for i, v in rows if i in asked
    }


def test_neighbours_equal_brute_force_with_full_reach(spark, monkeypatch):
    """Vectors of several lengths and norms, ties, copies and unusable ones."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 300)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")  # shards and batches end at different rows
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    rng = np.random.default_rng(3)
    rows = [(n, (rng.normal(size=8) * rng.uniform(0.5, 3)).astype(np.float32).tolist()) for n in range(800)]
    rows += [(n, rows[5][1]) for n in range(800, 900)]  # copies
    rows += [(n, [float(n % 3), 1.0]) for n in range(900, 940)]  # another length, with ties
    nan, inf = float("nan"), float("inf")
    rows += [(940, None), (960, [0.0] * 8), (980, [nan] * 8), (1000, [inf] * 8), (1020, []), (1040, [None] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id BIGINT, embedding ARRAY<FLOAT>, score DOUBLE")
    asked = frame.where("vec_id % 20 = 0")
    found: dict[int, list] = {}
    for row in neighbours.nearest_neighbours(frame, asked, k=20, reach=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((-row.score, row.vec_id))
        assert row.rank == len(found[row.query_id])
    assert found == brute_force(rows, set(range(0, 1100, 20)), 20)
    assert neighbours.nearest_neighbours(frame.limit(0), asked).count() == 0
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_neighbour_query_recall(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    exact = brute_force(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    found = {(r.query_id, r.vec_id) for r in queries.neighbour_search(spark, folder).collect()}
    wanted = {(i, j) for i, near in exact.items() for _, j in near}
    assert len(found & wanted) >= 0.95 * len(wanted) and len(found) == len(wanted)


ARTICLE = "<h1>A &amp; B</h1><p>First  <b>bold</b>\nwords<p>Second&nbsp;one<br>goes on<ul><li>x<li>y</ul><p>."
TEXT = "A & B\nFirst bold words\nSecond one goes on\nx\ny\n."
FURNITURE = (
    "<script>var a = '<p>no</p>';</script><style>p{}</style><nav><a href=/>Home page of ours</a></nav>"
    "<div class='cookie-notice'>We use cookies, many of them</div><aside>Other things to read on this site</aside>"
    "<form><label>Mail</label><button>Join</button></form><div id=comments><p>Great article, thanks a lot!</p></div>"
    "<div class='ad'>Buy things now, cheaper than ever</div><footer>&copy; someone</footer><!-- <p>hidden</p> -->"
)


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title></head><body><header>Site</header>{FURNITURE}<article>{ARTICLE}</article>{FURNITURE}</body></html>",
    f"<body>{FURNITURE}<main>{ARTICLE}{FURNITURE}</main><p>See also</p>",
    f"{FURNITURE}<div class=post-body>{ARTICLE}</div>{FURNITURE}",
    f"<ARTICLE>{ARTICLE}",
    f"<html><head><title>T</title><body>{FURNITURE}<div class='layout has-sidebar'>{ARTICLE}</div>{FURNITURE}",
    f"<body><form id=whole-page>{FURNITURE}<div class=content>{ARTICLE}</div></form>",
    f"<table><tr><td><a href=/>Home</a><td>{ARTICLE}<td>Buy now</table><div class=commentThread><p>I read all of it twice</p></div>",
])
def test_main_text_leaves_page_furniture_out(page):
    """Made-up pages that mark their article in different ways, or not at all."""
    usual = html_text.ContentWeights(html_text.USUAL_WEIGHTS, tag=0.1)
    assert html_text.main_text(page, usual) == TEXT


@pytest.mark.parametrize("around", ["<article id=legal-search class='post category-legal'>{}</article>", "<main>{}</main>", "<div class=content>{}</div>"])
def test_names_made_from_titles_are_no_furniture(around):
    """A made-up article whose ids repeat its titles, with a formula and real furniture in it."""
    formula = "<math><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation encoding=tex>\\frac12</annotation></math>"
    article = (
        f"<section id=search-trees><h2 id=search>Search trees</h2><p id=related-keys>Half of {formula} is a quarter, as all of us know.</p></section>"
        "<div id=legal class='section level2'><h2 id=legal>Legal</h2><p class=social-history>Nobody owns a tree, whatever its height may be.</p></div>"
        "<div class=related-posts><p>Ten more things about trees that you must read</p></div>"
        "<div class='share-buttons'><p>Tell all of your friends about this page now</p></div>"
    )
    usual = html_text.ContentWeights(html_text.USUAL_WEIGHTS, tag=0.1)
    assert html_text.main_text(around.format(article), usual).split("\n") == [
        "Search trees", "Half of 1 2 is a quarter, as all of us know.", "Legal", "Nobody owns a tree, whatever its height may be."
    ]


def test_text_outside_paragraphs_is_found():
    """A made-up story in bare containers, after a labelled advert."""
    story = "The council met on Tuesday to talk about the new bridge over the river."
    page = f"<div class=ad>{story}</div><div><div>{story}</div><div>{story}<br>{story}</div></div><div>Page 1 of 2</div>"
    found = html_text.main_text(page, html_text.ContentWeights(html_text.USUAL_WEIGHTS, tag=0.5))
    assert found == f"{story}\n{story} {story}"


def test_best_region_equals_trying_every_region():
    rng = random.Random(6)
    weights = html_text.ContentWeights({"good": 1.0, "bad": -1.0}, tag=0.5)
    for _ in range(200):
        blocks = [
            html_text.Block("w " * rng.randint(1, 5), rng.choice(["good", "bad"]), rng.randint(0, 3), False, False)
            for _ in range(rng.randint(0, 12))
        ]
        scores = [weights.score(block) for block in blocks]
        start, end = html_text.content_region(blocks, weights)
        every = [sum(scores[a:b]) for a in range(len(blocks)) for b in range(a + 1, len(blocks) + 1)]
        assert sum(scores[start:end]) == max(every, default=0.0)


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "no markup, &lt;just text"), (None, "u", "<p>" * 5000 + "deep"), (5, "u", "<a <b =' <p>x")]
    frame = spark.createDataFrame([(*row, "own") for row in pages], "page_id BIGINT, url STRING, html STRING, text STRING")
    texts = [row.text for row in html_text.extract_text(frame).collect()]
    assert texts[:2] == ["", ""] and texts[3] == "deep" and len(texts) == 5
    assert html_text.extract_text(frame.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_packs_them(spark, scratch):
    """A made-up corpus with toxic texts, copies, a leaked item and a shared line."""
    rng = random.Random(8)
    line = "This made-up line of more than forty characters is shared."
    item = " ".join(rng.choices(WORDS, k=30))
    docs, labels = {}, []
    for n in range(600):
        text = " ".join(rng.choices(WORDS, k=150))
        toxic = n % 5 == 4
        docs[n] = text + " blockhead" * 3 * toxic
        labels.append((n, int(toxic)))
    docs |= {n: docs[n - 600] for n in range(600, 604)}  # copies of clean documents
    docs |= {n: f"{docs[n]}\n{line}" for n in (10, 11, 12, 13, 15, 16)}
    docs[20] = f"{docs[20]} {item} end"
    folder = f"{scratch}/corpus"
    rows = [(n, text, "en", "s", len(text), "own") for n, text in docs.items()]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, component_id STRING")
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")

    left = frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == frame.columns, name
    kept = {row.doc_id: row for row in left.collect()}
    assert set(kept) == {n for n in range(600) if n % 5 != 4} - {20}
    assert sum(line in row.text for row in kept.values()) == 1 and line in kept[16].text
    assert all(row.n_chars == len(row.text) for row in kept.values())
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(kept)


def test_rows_with_missing_or_repeated_ids_are_removed_too(spark, scratch):
    """Made-up rows: copies without an id or with one id, two texts with one id, and a leaked item without an id."""
    rng = random.Random(9)
    one, two, three, four, item = (" ".join(rng.choices(WORDS, k=80)) for _ in range(5))
    rows = [(7, one), (7, one), (3, one), (None, one), (None, two), (None, two), (5, three), (5, four), (None, f"{three[:200]} {item}"), (5, item)]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)
    folder = f"{scratch}/odd_ids"
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    left = corpus_pipeline.remove_near_duplicates(spark, frame, folder)
    assert left.columns == frame.columns and left.count() == 6
    left = corpus_pipeline.remove_benchmark_leaks(spark, left, folder)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(3, one), (None, two), (5, three), (5, four)], key=str)


SENTENCE = "This made-up sentence has enough words to be the main text."


def test_scan_finds_the_article_with_its_marks_hidden(spark, data_root):
    """Weights from one half of the pages; on the other half the marks are taken away."""
    pages = spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet")).select("page_id", "html")
    weights = html_text.learn_weights(pages.where("page_id % 2 = 0"))
    held_out = [row.html for row in pages.where("page_id % 2 = 1 AND html IS NOT NULL").collect()]
    hidden = [re.sub(r"<(/?)(?:article|main)\b", r"<\1div", html) for html in held_out]
    assert held_out and hidden != held_out
    assert [html_text.main_text(html, weights) for html in hidden] == [html_text.main_text(html, weights) for html in held_out]


def test_learned_weights_decide_whether_marks_are_trusted():
    """A made-up page that marks only a teaser as an article."""
    story = "The river rose again in the night and the lower streets were closed until noon."
    page = f"<body><article><p>Read our other stories today.</p></article><div><p>{story}</p><p>{story}</p></div></body>"
    usual = html_text.ContentWeights(html_text.USUAL_WEIGHTS, tag=0.5)
    assert html_text.main_text(page, usual) == "Read our other stories today."
    learned = html_text.USUAL_WEIGHTS | {"p@outside": 2.0, "p+short@inside": -2.0}
    assert html_text.main_text(page, html_text.ContentWeights(learned, tag=0.5)) == f"{story}\n{story}"


@pytest.mark.parametrize("html, text", [
    # an article is one, whatever its name
    (f'<article class="post legal"><p>{SENTENCE}</p></article>', SENTENCE),
    (f'<nav><p>{SENTENCE}</p></nav><main class="search"><p>{SENTENCE}</p></main>', SENTENCE),
    (f'<article><p>{SENTENCE}</p><article class="comment"><p>{SENTENCE}</p></article></article>', SENTENCE),
    # what is left out inside a sentence does not divide it
    ('<article><p>One <script>x</script>line <svg><title>t</title></svg>with <button>go</button>out <span class="ad">buy</span>breaks</p></article>',
     "One line with out breaks"),
    (f'<article><div>{SENTENCE} <span class="ad">buy <p>now</p></span></div></article>', SENTENCE),
])
def test_parts_left_out_of_an_article(html, text):
    assert html_text.main_text(html, html_text.ContentWeights(html_text.USUAL_WEIGHTS, tag=0.5)) == text


def test_deeply_nested_pages_take_linear_time():
    """Made-up pages with 30,000 open elements; each took minutes when every text looked at all of them."""
    weights = html_text.ContentWeights(html_text.USUAL_WEIGHTS, tag=0.5)
    start = time.process_time()
    for tag in ("<b>", "<div>", "<i></q>"):
        html_text.main_text(f"{tag}word " * 30_000, weights)
    assert time.process_time() - start < 30
