"""The stages in a row: each keeps clean documents and acts on what it finds."""

import os

import corpus_pipeline
from nacelle.llm.queries import near_duplicate_groups, table

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_pipeline_ends_in_token_ids_of_clean_documents(spark):
    docs = table(spark, FOLDER, "documents")
    result = corpus_pipeline.run(spark, FOLDER)
    ids = [r["doc_id"] for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.4 * docs.count() < len(ids) < docs.count()
    group = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(spark, FOLDER).collect()}
    assert len({group[k] for k in ids}) >= 0.99 * len(ids)


def test_stages_return_documents_and_take_empty_tables(spark):
    docs = table(spark, FOLDER, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, FOLDER).columns == docs.columns, name
        assert stage(spark, docs, FOLDER).count() == 0


def test_each_row_counts_whatever_its_id(spark):
    docs = table(spark, FOLDER, "documents")
    texts = [f"{name} " + " ".join(f"{name}{k}" for k in range(80)) for name in ("river", "garden", "music")]
    item = table(spark, FOLDER, "benchmark").filter("text is not null").first()["text"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, item), (None, item), (8, None)]
    odd = docs.limit(0).unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"), allowMissingColumns=True)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near-duplicates"](spark, odd, FOLDER)
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted([*texts, item, ""])
    clean = stages["benchmark decontamination"](spark, odd, FOLDER)
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in clean.collect()) == sorted((i or 0, t or "") for i, t in rows if t != item)
    for name in ("toxicity", "quality rules"):
        assert stages[name](spark, odd, FOLDER).filter("text is not null").count() >= 5, name
