"""The corpus pipeline on made-up documents beside real ones."""

import corpus_pipeline
from shelfcast.session import scratch_path


def test_each_stage_drops_what_it_should(spark, sf001):
    folder = scratch_path(spark, "tables")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    good = docs.where("doc_id = 9").first()
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    made_up = [(10_000, "12 34 !!", None, None, 8), (10_001, good.text, None, None, 1), (10_002, None, None, None, None),
               (10_003, f"{good.text[:900]} {item} {good.text[1800:2700]}", None, None, 1)]
    docs.unionByName(spark.createDataFrame(made_up, docs.schema)).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    assert 9 in kept and not kept & {r[0] for r in made_up}
    assert result.where("not decodes").isEmpty() and set(docs.columns) < set(result.columns)


def test_rows_without_an_id_or_with_the_same_one_count_apart(spark, sf001):
    a, b, c = (" ".join(f"{p}{k}" for k in range(80)) for p in "abc")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    made_up = [(5, a), (5, a), (5, a), (7, a), (None, a), (None, b), (None, b), (None, c), (5, c + " end"), (8, None)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, sf001).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(5, a), (None, b), (5, c + " end"), (8, None)]))
    docs = spark.createDataFrame([(None, f"{a} {item} {a}"), (None, b), (5, f"{b} {item}"), (5, c)], docs.schema)
    kept = corpus_pipeline.without_benchmark(spark, docs, sf001).collect()
    assert {tuple(r) for r in kept} == {(None, b), (5, c)}


def test_columns_that_operators_use_themselves_are_kept(spark, sf001):
    """Made-up documents with columns named as those that the stages add for their own work."""
    docs = spark.createDataFrame([(1, "mine", 7, " ".join(f"a{k}" for k in range(60))), (2, None, None, None)],
                                 "doc_id long, score string, row_key int, text string")
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmark):
        assert sorted(map(tuple, stage(spark, docs, sf001).collect())) == sorted(map(tuple, docs.collect()))
        assert stage(spark, docs.limit(0), sf001).count() == 0
    assert corpus_pipeline.good_quality(spark, docs, sf001).schema == docs.schema
