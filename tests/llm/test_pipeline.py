import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_take_any_extra_column(spark):
    given, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="tillstar-corpus-")
    names = ["_id", "_key", "_version", "_spans", "text_key", "spans", "document", "kept", "changed", "length"]
    docs = spark.read.parquet(f"{given}/documents.parquet")
    docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)]).write.parquet(f"{folder}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    stored = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == stored.columns and 0 < docs.count() <= stored.count(), name
        assert docs.where("_id != 0 OR length != 9 OR spans != 5").isEmpty()
    pieces = corpus_pipeline.run(spark, folder)
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == {
        r[0] for r in docs.select("doc_id").collect()}
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()
