"""The stages of the corpus pipeline, one after the other and on odd rows."""

import corpus_pipeline


def test_stages_narrow_the_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3]
    assert corpus_pipeline.run(spark, sf0001).count() == sizes[4]


def test_odd_rows_and_empty_tables(spark, sf0001, odd):
    for docs in (spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, sf0001).count() <= 3 * docs.count()
