"""The stages of the corpus pipeline, each on what the one before it kept."""

import corpus_pipeline
from cohortscope.llm import phrases, queries, simhash
from tests.conftest import data_dir


def test_every_stage_takes_effect(spark):
    folder = data_dir("sf0.001")
    docs = queries.documents(spark, folder)
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = seen[name] = stage(spark, docs, folder).checkpoint()
    for name in list(seen)[:-1]:
        assert seen[name].columns == columns
    clean = seen["benchmark"]
    assert simhash.near_duplicates(clean).where("doc_id <> component_id").count() == 0
    assert phrases.contamination(clean, queries.benchmark(spark, folder)).where(
        "contaminated").count() == 0
    assert seen["tokens"].count() == clean.count() > 100
    assert corpus_pipeline.run(spark, folder).count() == clean.count()
