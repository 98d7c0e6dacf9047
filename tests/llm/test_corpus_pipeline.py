"""The pipeline end to end on a small corpus built here."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, bits int"


def write_tables(spark, folder, documents, labels=(), benchmark=()):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_bad_documents_go_and_one_of_each_class_stays(spark, scratch):
    rng = random.Random(8)
    words = "the river runs past old houses and small gardens where people talk in the evening about rain and bread".split()
    prose = lambda: " ".join(rng.choices(words, k=120)) + "."
    item = "which lantern burns longest at sea? a copper lantern filled with whale oil burns longest"
    texts = {i: prose() for i in range(120)}
    # Made up for the test: insulting documents, noise, copies and a leaked item.
    texts |= {i: texts[i] + " You idiot scum." for i in range(0, 30)}
    texts |= {200: "#%&| X!! " * 60, 201: texts[100], 202: texts[100], 203: f"{prose()} {item} {prose()}", 204: None}
    spark.createDataFrame([(i, t, "en", "s", 1.5) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, score double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 30)) for i in range(100)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {*range(30, 120), 204}


def test_empty_tables_give_an_empty_result(spark, scratch):
    write_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_odd_rows_pass_where_nothing_speaks_against_them(spark, scratch):
    """Without labels or benchmark only near duplicates go: null, empty and blank texts are one class."""
    rng = random.Random(3)
    long = " ".join(str(rng.random()) for _ in range(100_000)) + "\n" * 300_000
    rows = [(1, None), (2, ""), (3, " \n "), (4, long), (5, "Rain fell."), (5, "Rain fell."), (None, "A row without an id."), (6, "Another text under one id."), (6, "Quite unlike the first one, in every word.")]
    write_tables(spark, scratch, [(i, t, None, None, 1) for i, t in rows], [(None, None, None), (4, None, None)], [(None, None), (1, "")])
    pieces = corpus_pipeline.run(spark, scratch).where("start = 0").collect()
    assert sorted(str(r["doc_id"]) for r in pieces) == ["1", "4", "5", "6", "6", "None"]
