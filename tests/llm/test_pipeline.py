"""The corpus pipeline over a small table: every stage keeps the columns, and the corpus is smaller and clean."""

from __future__ import annotations

import corpus_pipeline
from flowcube.llm.decontaminate import find_benchmark_passages
from flowcube.llm.store import saved, table


def test_pipeline_runs_end_to_end(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    corpus = corpus_pipeline.run(spark, sf0001).cache()
    assert corpus.columns == [*docs.columns, "copy"]
    assert 0 < corpus.select("doc_id").distinct().count() < docs.count()
    assert find_benchmark_passages(corpus, table(spark, sf0001, "benchmark")).filter("contaminated").count() == 0


def test_stages_take_odd_rows_and_columns(spark, sf0001):
    texts = [None, "", " \n", "one", "x y " * 200_000, *[r.text for r in table(spark, sf0001, "documents").limit(60).collect()]]
    rows = [(i if i % 9 else None, t, ["a", None][i % 2], i, "d", "r") for i, t in enumerate(texts)]
    rows += rows[3:20]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy long, `a.b c` string, `row` string")
    for table_ in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            kept = saved(stage(spark, table_, sf0001), "stage")
            assert sorted(kept.columns) == sorted(docs.columns), name
            assert kept.count() <= 3 * table_.count()
            table_ = kept
    assert table_.count() == 0
