"""The corpus pipeline, stage by stage, on documents with columns named like the stages' own."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    docs = docs.withColumns({"_cuts": F.lit(1), "removed_lines": F.lit(2), "first_ids": F.lit("x"), "id": F.lit(3)})
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, kept, tiny), f"test-{name}")
        assert after.dtypes == docs.dtypes, name
        assert after.select("doc_id").exceptAll(kept.select("doc_id")).isEmpty(), name
        assert after.where("_cuts != 1 OR removed_lines != 2 OR first_ids != 'x' OR id != 3").isEmpty(), name
        kept = after
    assert 0 < kept.count() < docs.count()
    windows = corpus_pipeline.STAGES[-1][1](spark, kept, tiny)
    assert windows.select("doc_id").distinct().count() == kept.count()


def test_ranking_stage_learns_from_all_labels(spark, tiny, monkeypatch):
    labels = spark.read.parquet(f"{tiny}/labels.parquet")
    learned = []
    fit = corpus_pipeline.quality_ranking.fit_quality
    monkeypatch.setattr(corpus_pipeline.quality_ranking, "fit_quality", lambda docs, given: learned.append(given.count()) or fit(docs, given))
    corpus_pipeline.keep_preferred(spark, spark.read.parquet(f"{tiny}/documents.parquet"), tiny)
    assert learned == [labels.count()]
