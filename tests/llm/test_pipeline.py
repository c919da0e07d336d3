"""The corpus pipeline on a small folder of made-up documents."""

import corpus_pipeline
from riskfeatures.session import shared_dir


def _saved_stages(spark):
    """Stage folders of all pipeline runs of this session."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/riskfeatures/corpus/*/*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return {status.getPath().toString() for status in found or []}


def test_every_stage_takes_effect(spark, tmp_path):
    long, item = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("word", 200), ("item", 12)))
    documents = {
        1: "A text of its own, é🙂, that stays.", 2: "Twice the very same text here", 3: "twice the very same text HERE",
        4: long, 5: long + " end", 6: f"before {item} after", 7: None,
    }
    spark.createDataFrame(list(documents.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    before = _saved_stages(spark)
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {n: documents[n] or "" for n in (1, 3, 4, 7)}
    assert [path.rsplit("/", 1)[1] for path in _saved_stages(spark) - before] == ["4"]
