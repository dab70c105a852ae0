"""Vector searches, page texts, quality scores and chat rendering on small invented rows."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import neighbour_graph
from storelens.llm.main_text import extract_main_text
from storelens.llm.neighbour_graph import nearest_neighbours
from storelens.llm.perspectives import render_perspectives
from storelens.llm.quality import fit_quality, score_quality
from storelens.llm.storage import stored_by
from storelens.llm.top_products import top_inner_products


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3_000, 16)).astype(np.float32)
    rows[100:140] = rows[7]  # copies, which tie
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(9_000, None, "x"), (9_050, [0.0] * 16, "x"), (9_100, [float("nan")] * 16, "x"), (9_150, [None] * 16, "x"), (None, [1.0] * 16, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_graph_search_finds_nearly_all_neighbours(table, vectors):
    found = by_query(nearest_neighbours(table, F.col("id") % 50 == 0).collect())
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    assert set(found) == set(range(0, 3_000, 50))
    hits = 0
    for q, rows in found.items():
        scores = unit @ unit[q]
        scores[q] = -9
        hits += len({v for v, _ in rows} & set(np.lexsort((np.arange(3_000), -scores.round(12)))[:5]))
        assert np.allclose([s for _, s in rows], scores[[v for v, _ in rows]], atol=1e-12)
    assert hits >= 0.9 * 5 * len(found)


def test_products_match_brute_force(table, vectors):
    found = by_query(top_inner_products(table, F.col("id") % 50 == 0).collect())
    whole = np.vstack([np.floor(256 * vectors.astype(float)), np.zeros(16)]).astype(int)
    ids = np.array([*range(3_000), 9_050])
    assert set(found) == {i for i in ids if i % 50 == 0}
    for q, rows in found.items():
        at = int(np.flatnonzero(ids == q)[0])
        scores = whole @ whole[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        assert rows == [(ids[i], scores[i]) for i in best]


def test_graph_of_more_vectors_than_the_sampled_trees_can_part(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SAMPLE", 32)
    monkeypatch.setattr(neighbour_graph, "LEAF", 40)
    unit = np.random.default_rng(3).normal(size=(4_000, 16))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "node long, vector array<double>")
    scores = unit @ unit.T - 9 * np.eye(len(unit))
    nearest = np.argsort(-scores, axis=1)[:, :10]
    found = {r.node: set(r.near) for r in neighbour_graph.build_graph(points, 2, len(unit)).collect()}
    assert sum(len(found[i] & set(near.tolist())) for i, near in enumerate(nearest)) >= 0.85 * nearest.size


def test_rows_stored_by_bucket_stay_in_place(spark):
    rows = spark.range(1_000).withColumn("bucket", F.pmod("id", F.lit(5)).cast("int"))
    with stored_by(rows, "bucket", 5, "by-bucket") as kept:
        asks = rows.where("id < 100").groupBy("bucket").cogroup(kept.groupBy("bucket")).applyInArrow(
            lambda few, all_: few.slice(0, 0).append_column("n", few["id"].slice(0, 0)) if not len(few) else
            few.slice(0, 1).append_column("n", [[len(all_)]]), "id long, bucket int, n long")
        plan = asks._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(bucket") == 1
        assert sorted((r.bucket, r.n) for r in asks.collect()) == [(b, 200) for b in range(5)]
        name = kept.inputFiles()[0].split("/")[-2].replace("-", "_")
        assert spark.catalog.tableExists(name)
    assert not spark.catalog.tableExists(name)


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_few_or_no_vectors(table, search):
    assert search(table.where("false"), F.lit(True)).count() == 0
    assert {(r.query_id, r.vec_id) for r in search(table.where("vec_id < 3"), F.lit(True)).collect()} == {
        (a, b) for a in range(3) for b in range(3) if a != b}


def test_page_text(spark):
    page = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body class="has-sidebar"><header>Site</header>
    <nav><ul><li>Home</ul></nav><article><h1>Caf&eacute; &amp; bar {n}</h1><p>First <b>bold</b>
    line {n}<p>Shared sentence.<div>Follow us</div><form>Search</form></article><div class="comments">Nice!</div><footer>(c)</footer></body>"""
    plain = "<body><div>Welcome to our site</div><div><p>Story {n}</p><p>More {n}</p></div><div class='ad-box'>Buy</div>"
    rows = [(i, f"http://A.example/{i}", page.replace("{n}", str(i))) for i in range(6)]
    rows += [(i, f"http://b.example/{i}", plain.replace("{n}", str(i))) for i in range(10, 16)]
    rows += [(20, "http://b.example:x/", "a < b &lt;i&gt;"), (21, None, None), (22, "::", ""), (23, "http://c.example", plain)]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # "Follow us" and the welcome line recur across the pages of their sites; a repeated sentence of the article stays.
    assert got[3].text == "Café & bar 3 First bold line 3 Shared sentence." and got[3].n_chars == len(got[3].text)
    assert got[12].text == "Story 12 More 12"
    assert got[20].text == "a < b <i>" and got[21].text == got[22].text == "" and got[21].n_chars == 0
    assert got[23].text == "Welcome to our site Story {n} More {n}"


def main_texts(spark, pages):
    rows = [(i, "http://a.example/", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_template_on_few_pages_of_a_large_site(spark):
    marked = [f"<article><p>Story {i}</p>{'<div>Sale today</div>' if i < 5 else ''}</article>" for i in range(40)]
    plain = [f"<div><h2>Introduction</h2><p>Plain story {i}</p></div>{'<div>Sale today</div>' if i < 5 else ''}" for i in range(40)]
    assert main_texts(spark, marked) == [f"Story {i}" for i in range(40)]
    assert main_texts(spark, plain) == [f"Introduction Plain story {i}" for i in range(40)]


def test_everyday_names_inside_an_article(spark):
    page = """<article class="post tag-comment"><h2 id="search">Search</h2><div class="entry-content tag-social"><p>Body</p></div>
    <section id="related-work"><p>Earlier work</p></section><div class="post comments">Nice!</div></article>"""
    assert main_texts(spark, [page]) == ["Search Body Earlier work"]


def test_story_beside_a_teaser_marked_as_article(spark):
    page = "<div>Our site</div><div><p>A long story in a plain element, number {i}</p></div><article><p>Read this</p></article>"
    assert main_texts(spark, [page.replace("{i}", "0")]) == ["Our site A long story in a plain element, number 0 Read this"]
    assert main_texts(spark, [page.replace("{i}", str(i)) for i in range(6)]) == [f"A long story in a plain element, number {i}" for i in range(6)]
    # The site's other pages mark their article, and still show that the line is template.
    others = [f"<div>Our site</div><article><p>A marked story, number {i}</p></article>" for i in range(5)]
    assert main_texts(spark, [page, *others])[0] == "A long story in a plain element, number {i} Read this"


def test_stray_quotes_and_listed_words_in_longer_names(spark):
    # Made-up faulty pages.
    pages = ['<p data-x="5" tall">Hello', "<p title=it's>First part</p><p>It isn't over", '<div class="layout-menu-left"><p>Left</p></div>',
             '<body class="share-page"><div class="share-page"><p>Shared</p></div>', '<div class="menu wide">Home</div><p title = "a>b">Body</p>',
             '<p class="x>No end', '<div id="sidebar">Aside</div>Main', "<p>Seen</p><!-- open <b>comment</b> and more"]
    assert main_texts(spark, pages) == ["Hello", "First part It isn't over", "Left", "Shared", "Body", "No end", "Main", "Seen"]


def test_deep_and_long_pages(spark):
    deep = "<div>" * 20_000 + "Bottom" + "</div>" * 20_000 + "<p>After"
    long = "<article>" + "".join(f"<section><p>Line {i}</p></section>" for i in range(20_000)) + "</article>"
    start = time.monotonic()
    assert main_texts(spark, [deep, long, "<a " * 50_000, '<p x="' * 50_000]) [:2] == [
        "Bottom After", " ".join(f"Line {i}" for i in range(20_000))]
    assert time.monotonic() - start < 60


def test_quality_on_held_out_labels(spark):
    rng = np.random.default_rng(2)
    good = lambda: " ".join(rng.choice(["the", "river", "runs", "to", "sea,", "and", "Anna", "sleeps."], 40))
    bad = lambda: " ".join(rng.choice(["BUY!!", "$$$", "now|||", "FREE###"], 40))
    rows = [(i, bad() if i % 4 == 0 else good(), 0.5) for i in range(200)] + [(900, None, 0.5), (901, "", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels, F.col("doc_id") % 5 != 0))
    got = {r.doc_id: r for r in scored.collect()}
    assert scored.columns == ["doc_id", "text", "score", "predicted"] and len(got) == 202
    assert all(got[i].predicted == int(i % 4 != 0) for i in range(0, 200, 5))
    assert all(0 <= r.score <= 1 for r in got.values())
    # Many copies of one labelled document, and a very long one, change nothing for the others.
    more = docs.union(docs.where("doc_id = 1").withColumn("doc_id", F.explode(F.array_repeat("doc_id", 500)))).union(
        spark.createDataFrame([(950, "the river runs " * 100_000, 0.5)], docs.schema))
    again = {r.doc_id: r.predicted for r in score_quality(more, fit_quality(more, labels, F.col("doc_id") % 5 != 0)).collect()}
    assert len(again) == 203 and all(again[i] == got[i].predicted for i in range(0, 200, 5))
    unlabelled = score_quality(docs, fit_quality(docs, labels.where("false"), F.lit(True)))
    assert unlabelled.where("predicted = 1").count() == 202


def test_quality_learns_from_every_label(spark):
    # Every 210th text, made up like the others, is in capitals.
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 210 == 0, "AB").otherwise("a b c").alias("text"))
    model = fit_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")), F.lit(True))
    assert model.mean[2 * 9 + 2] == pytest.approx(1 / 210, rel=1e-9)


def brute_perspectives(rows, part_turns):
    whole = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            whole.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    quoted = lambda name: '"' + name.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n").replace("<|", "<\\|") + '"'
    found = {}
    for conv_id, turns in whole.items():
        turns = [(role.strip(" ") or "unknown", text.replace("<|", "< |")) for _, _, role, text in sorted(turns)]
        for speaker in {who for who, _ in turns} - {"system"}:
            for part in range(0, len(turns), part_turns):
                text, learn = "", []
                for who, said in turns[part:part + part_turns]:
                    text += "<|im_start|>" + {"system": "system", speaker: "assistant"}.get(who, f"user name={quoted(who)}") + "\n"
                    if who == speaker:
                        learn.append((len(text), len(text) + len(said) + len("<|im_end|>")))
                    text += f"{said}<|im_end|>\n"
                found[conv_id, speaker, part // part_turns] = text, learn
    return found


@pytest.mark.parametrize("part_turns", [3, 1_000])
def test_every_speaker_is_the_assistant_once(spark, part_turns):
    # Made-up dialogues, with speakers whose names nearly agree, turns that tie and a long one.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bo b", None), (1, 2, "bo_b", "é😀"), (1, 3, " ann", "Bye"),
            (2, 0, None, "?"), (2, 0, None, "?"), (2, None, 'q"\\<|\n', "!"), (3, 0, "system", "x"), (None, 0, "ann", "lost")]
    rows += [(4, i, f"s{i % 3}", f"line {i}") for i in range(50)]
    table = spark.createDataFrame([(*r, "kept out") for r in rows], "conv_id long, turn long, role string, text string, speaker string")
    got = render_perspectives(table, part_turns).collect()
    assert {(r.conv_id, r.speaker, r.part): (r.text, [tuple(s) for s in r.learn]) for r in got} == brute_perspectives(rows, part_turns)
    assert render_perspectives(table.where("false")).count() == 0
    if part_turns > 3:
        first = next(r for r in got if (r.conv_id, r.speaker) == (1, "ann"))
        assert [first.text[s.start:s.end] for s in first.learn] == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"]
