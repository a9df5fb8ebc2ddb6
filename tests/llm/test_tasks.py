import pyarrow as pa

from streamlayers.llm.tasks import SLICE_BYTES, prepare_tasks, text_slices

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "bytes": [batch.nbytes]})

    prepare_tasks(spark)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('word ', 20000 + int(id)) AS text"
    )
    batch_stats = texts_df.mapInArrow(
        measure_batches, "texts BIGINT, bytes BIGINT"
    ).collect()
    assert sum(batch.texts for batch in batch_stats) == 200
    assert max(batch.bytes for batch in batch_stats) < 1.1 * SLICE_BYTES


def test_prepare_tasks_updates_batch_size_on_each_call(spark):
    for slice_bytes in (SLICE_BYTES, 6 * SLICE_BYTES, SLICE_BYTES):
        prepare_tasks(spark, slice_bytes)
        assert spark.conf.get(BATCH_BYTES_SETTING) == str(slice_bytes)


def test_prepare_tasks_preserves_user_configured_batch_size(spark, set_conf):
    set_conf(BATCH_BYTES_SETTING, "12345678b")
    prepare_tasks(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "12345678b"


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["", "abc", "x" * 25, "de", "", "fghijklm", "n"])
    batches = [
        texts[batch_slice].to_pylist()
        for batch_slice in text_slices(texts, slice_bytes=10)
    ]
    assert batches == [["", "abc", "x" * 25], ["de"], ["", "fghijklm", "n"]]
    assert list(text_slices(pa.array([], pa.string()))) == []
