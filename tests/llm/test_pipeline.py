"""The corpus pipeline, stage by stage, over a small table set."""

import corpus_pipeline
from courtside.llm import decontaminate, simhash
from courtside.llm.tables import read
from courtside.session import cut_lineage
from tests.conftest import data_dir


def test_filtering_stages_take_effect(spark):
    folder = data_dir("sf0.001")
    docs = read(spark, folder, "documents")
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[0] > kept[-1] > kept[0] / 2
    assert simhash.near_duplicates(docs).where("doc_id != component_id").count() == 0
    assert decontaminate.benchmark_hits(docs, read(spark, folder, "benchmark")).where("size(hits) > 0").count() == 0
