"""Test sink correctness under replays, failures and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from streamlayers.plans.lookups import dim_key_lookup
from streamlayers.sinks import dimension_table
from streamlayers.sinks.append_log import AppendLog
from streamlayers.sinks.dimension_store import DimensionStore
from streamlayers.sinks.dimension_table import open_dimension
from streamlayers.sinks.keyed_table import KeyedTable, read_result_table
from streamlayers.sinks.sink_tables import SinkTable
from streamlayers.sinks.tables import publish, read_published
from streamlayers.storage import materialize, get_shared_folder
from streamlayers.streaming.handover import Relay
from tests.warehouse import collect_sorted_tuples

SCHEMA = "key STRING, n INT"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def inject_failure(df):
    return df.filter(raise_error(concat(lit("simulated failure at "), "key")).isNull())


def test_publish_overwrites_table_only_on_success(spark, tmp_path, rows):
    publish(rows(("old", 1)), str(tmp_path), "t", ["key"])
    publish(rows(("007", 2), (None, 3)), str(tmp_path), "t", ["key"])
    with pytest.raises(PySparkException):
        publish(inject_failure(rows(("a", 4))), str(tmp_path), "t")

    assert collect_sorted_tuples(read_published(spark, f"{tmp_path}/t")) == [
        (None, 3),
        ("007", 2),
    ]


def test_empty_table_preserves_schema(spark, tmp_path, rows):
    publish(rows(), str(tmp_path), "t", ["key"])

    assert read_published(spark, f"{tmp_path}/t").dtypes == [
        ("key", "string"),
        ("n", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{tmp_path}/other")


def test_append_log_is_idempotent_per_batch(spark, tmp_path, rows):
    log = AppendLog(spark, str(tmp_path), SCHEMA, ["key"])
    log.append(rows(("a", 1)), 0)
    with pytest.raises(PySparkException):
        log.append(inject_failure(rows(("b", 2))), 1)
    log.append(rows(("b", 2)), 1)
    AppendLog(spark, str(tmp_path), SCHEMA, ["key"]).append(rows(("b", 2)), 1)

    assert collect_sorted_tuples(log.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "micro_batch", "key"
    ) == [(0, "a"), (1, "b")]


def test_keyed_table_upsert_is_idempotent_across_compactions(spark, tmp_path, rows):
    aggregations = {"n": "sum(n)"}
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], combine=aggregations, fold_every=2
    )
    table.share()
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.upsert(rows(("a", 1), (None, batch_id)), batch_id)

    assert collect_sorted_tuples(read_result_table(spark, str(tmp_path))) == [
        (None, 10),
        ("a", 5),
    ]
    assert collect_sorted_tuples(table.read(before=4)) == [(None, 6), ("a", 4)]
    assert len([path for path in tmp_path.iterdir() if path.is_dir()]) == 3


def test_full_compactions_become_less_frequent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=2)
    full_rewrite_batches = []
    for batch_id in range(24):
        table.upsert(
            spark.sql("SELECT string(? % 5) AS key, ? AS n", [batch_id] * 2), batch_id
        )
        if list(tmp_path.glob(f"batches_0_{batch_id}_*")):
            full_rewrite_batches.append(batch_id)

    assert full_rewrite_batches == [0, 2, 4, 7, 12, 20]
    assert collect_sorted_tuples(table.read()) == [
        ("0", 20),
        ("1", 21),
        ("2", 22),
        ("3", 23),
        ("4", 19),
    ]


def test_compaction_drops_retracted_rows_and_keeps_files_from_other_runs(
    spark, tmp_path, rows
):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(rows(("old", 0)), 0)
    previous_run_paths = set(tmp_path.iterdir())

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=2)
    table.upsert(rows(("new", 1)), 1, retracted=rows(("old", 0)))
    assert collect_sorted_tuples(table.read()) == [("new", 1)]
    for batch_id in (2, 3):
        table.upsert(rows(("new", batch_id)), batch_id)

    assert collect_sorted_tuples(table.read()) == [("new", 3)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/batches_0_2_*"), "key"
    ) == [("new",)]
    assert previous_run_paths <= set(tmp_path.iterdir())


@pytest.fixture
def changes(spark):
    schema = "row_key STRING, ts LONG, seq LONG, operate_type STRING, cells MAP<STRING, STRING>"
    table_col = lit("users").alias("sink_table")
    return lambda *values: spark.createDataFrame(list(values), schema).select(
        "*", table_col
    )


def make_user_store(spark, folder, num_users: int) -> DimensionStore:
    store = DimensionStore(spark, str(folder))
    store.open([SinkTable("users", ("id", "name"), "id")])
    store.load(
        "users",
        spark.range(num_users).selectExpr("string(id)", "md5(string(id)) name"),
        "id",
    )
    return store


def test_dimension_views_apply_changes_in_event_order(spark, tmp_path, changes):
    store = DimensionStore(spark, str(tmp_path))
    store.open([SinkTable("users", ("id", "name"), "id")])
    store.load(
        "users", spark.createDataFrame([("1", "a"), ("2", "b")], ["id", "name"]), "id"
    )
    store.merge(changes(("1", 10, 1, "delete", {"id": "1"})), 0)

    reopened = DimensionStore(spark, str(tmp_path))
    reopened.open([SinkTable("users", ("id", "level"), "id")])
    late_update = ("1", 9, 2, "update", {"id": "1", "level": "8"})
    reopened.merge(
        changes(late_update, ("3", None, 3, "insert", {"id": "3", "level": "5"})), 1
    )

    assert collect_sorted_tuples(spark.table(f"{store.schema}.users")) == [
        ("2", "b", None),
        ("3", None, "5"),
    ]


def test_dimension_has_unique_keys_and_prunes_buckets_on_merge_and_lookup(
    spark, tmp_path, changes
):
    def list_current_files() -> set[str]:
        return set(
            open_dimension(spark.newSession(), str(tmp_path), "users")
            .read()
            .inputFiles()
        )

    for batch_id in range(3):
        restarted_store = make_user_store(spark, tmp_path, 100)
        files_before = list_current_files()
        update = (
            "7",
            batch_id,
            batch_id,
            "update",
            {"id": "7", "name": f"name {batch_id}"},
        )
        restarted_store.merge(changes(update), batch_id)
        assert (len(files_before), len(list_current_files() - files_before)) == (8, 1)

    matched_df = open_dimension(spark, str(tmp_path), "users").lookup(
        spark.sql("SELECT '7' AS _key")
    )
    assert spark.read.parquet(*list_current_files()).count() == 100
    assert (
        collect_sorted_tuples(matched_df, "name"),
        len(matched_df.inputFiles()),
    ) == ([("name 2",)], 1)
    assert collect_sorted_tuples(
        dim_key_lookup(spark, "unused", str(tmp_path), "users", "7,,7")
    ) == [
        ("users", "", None, None, False, 1),
        ("users", "7", "id", "7", True, 2),
        ("users", "7", "name", "name 2", True, 2),
    ]


def test_growing_dimension_is_rebucketed_and_old_files_are_deleted(
    spark, tmp_path, changes, monkeypatch
):
    monkeypatch.setattr(dimension_table, "MAX_BUCKET_BYTES", 10_000)
    monkeypatch.setattr(dimension_table, "KEPT_SNAPSHOTS", 2)
    store = make_user_store(spark, tmp_path, 3000)
    store.merge(changes(("7", 1, 1, "delete", {"id": "7"})), 0)

    assert open_dimension(spark, str(tmp_path), "users").snapshot.buckets == 16
    assert spark.table(f"{store.schema}.users").count() == 2999
    assert len(list(tmp_path.glob("table-users/rows-*/_bucket=*"))) == 17


def test_batch_queue_inbox_lists_only_unacknowledged_batches(spark, tmp_path, rows):
    for batch_id in range(5):
        restarted_queue = Relay(spark, str(tmp_path), SCHEMA)
        restarted_queue.send(rows(("a", batch_id)), batch_id)
        restarted_queue.acknowledge(batch_id, batch_id)
    restarted_queue.send(rows(("replayed", 0)), 0)

    assert [path.name for path in tmp_path.glob("inbox/*")] == ["4_"]
    assert collect_sorted_tuples(restarted_queue.read(restarted_queue.parcels(0))) == [
        ("a", n, n) for n in range(5)
    ]


def test_dimension_schema_cannot_map_to_two_folders(spark, tmp_path):
    users = SinkTable("users", ("id",), "id")
    DimensionStore(spark, f"{tmp_path}/first", "contested").open([users])

    with pytest.raises(ValueError, match="another folder"):
        DimensionStore(spark, f"{tmp_path}/second", "contested").open([users])


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))

    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
