"""The whole pipeline: stages keep the columns of documents and their decisions reach the end."""

import os

import corpus_pipeline
from tessera.sources.tables import read_table


def test_pipeline_packs_what_the_stages_keep(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    kept = corpus_pipeline.quality_rules(spark, docs, folder)
    assert kept.columns == docs.columns
    known = {r.doc_id for r in kept.select("doc_id").collect()}
    layout = corpus_pipeline.run(spark, folder).collect()
    assert layout and {r.doc_id for r in layout} <= known < {r.doc_id for r in docs.select("doc_id").collect()}
