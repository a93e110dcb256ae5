"""The corpus pipeline: what each stage keeps, also for odd rows."""

import corpus_pipeline


def test_stages(spark, data_root, docs, no_docs):
    for given in (docs, no_docs):
        left = given
        for name, stage in corpus_pipeline.STAGES:
            before, left = left, stage(spark, left, str(data_root)).cache()
            if name != "encode":
                assert left.columns == docs.columns
                assert left.select("doc_id", "text").exceptAll(before.select("doc_id", "text").join(spark.range(2).select(), how="cross")).count() == 0
            if name == "language":
                assert left.count() == before.where(r"text rlike '\\p{L}'").count()
            if name == "mix":
                assert left.select("doc_id").distinct().count() == before.count()
            if name == "near_dedup":
                assert left.where("text like '%changed%'").count() == given.limit(1).count()
        assert left.count() == before.count()


def test_run(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert found.where("size(ids) = n_tokens and n_tokens > 0").count() == found.count() > 50
