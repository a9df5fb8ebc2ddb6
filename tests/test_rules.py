"""Test routing rule loading and sink table creation."""

import pytest

from streamlayers.operators import routing
from streamlayers.operators.routing import RulesError
from streamlayers.plans.routing import (
    dim_table_setup,
    fact_tables_backfill,
    route_config_load,
)
from streamlayers.sinks.tables import read_published
from streamlayers.sources.rules import SETTINGS_PREFIX
from streamlayers.sources.tables import RULE_COLUMNS, read_table
from streamlayers.streaming.change_routing import (
    db_change_route_stream,
    db_route_refresh_stream,
    dim_upsert_stream,
)
from streamlayers.streaming.settings import StreamSettings
from tests.warehouse import (
    add_file,
    change,
    message,
    collect_sorted_tuples,
    write_tables,
)

RULES = [
    (1, "user_info", "insert", "hbase", "dim_user", "id,name", None, "SALT=2"),
    (2, "coupon", "insert", "hbase", "dim_coupon", "name"),
    (3, "order_info", "insert", "kafka", "dwd_order", "total,id"),
    (4, "comment", "insert", "clickhouse", "ads_comment", "id,stars"),
]
CHANGES = [
    message(1, change("user_info", "insert", id=7, name="ann", phone="unlisted")),
    message(2, change("user_info", "insert", name="no key")),
    message(3, change("order_info", "insert", id=1, total=2.5, note="unlisted")),
    message(4, change("comment", "insert", id=3, stars=5), days=1),
    message(5, change("comment", "delete", id=3), days=1),
    message(6, change("comment", "insert"), days=1),
]


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", table_process=RULES, ods_base_db_m=CHANGES)


def test_loads_rules_from_jdbc_query(spark, source, tmp_path, set_conf):
    # Derby ships with Spark and runs in memory inside the test JVM, so it needs no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:rules;create=true"
    rules = read_table(spark, source, "table_process")
    rules.toDF(*map(str.upper, rules.columns)).write.jdbc(url, "shop_rules")
    file_rules = collect_sorted_tuples(route_config_load(spark, source))

    set_conf(SETTINGS_PREFIX + "url", url)
    with pytest.raises(Exception, match="TABLE_PROCESS|table_process"):
        route_config_load(spark, "unused")
    set_conf(SETTINGS_PREFIX + "query", "SELECT * FROM shop_rules WHERE rule_no > 1")

    assert collect_sorted_tuples(route_config_load(spark, "unused")) == file_rules[1:]


def test_camel_case_renaming_can_be_disabled(spark, source):
    assert route_config_load(spark, source, camel=False).columns == [
        "rule_no",
        *RULE_COLUMNS,
    ]


@pytest.mark.parametrize(
    "job",
    [
        route_config_load,
        dim_table_setup,
        fact_tables_backfill,
        db_change_route_stream,
        db_route_refresh_stream,
        dim_upsert_stream,
    ],
)
def test_jobs_raise_on_empty_rules(spark, tmp_path, job):
    with pytest.raises(RulesError, match="empty"):
        job(spark, write_tables(tmp_path))


def test_raises_when_rule_count_exceeds_limit(spark, source, monkeypatch):
    monkeypatch.setattr(routing, "MAX_RULES", 3)

    with pytest.raises(RulesError, match="more than 3"):
        route_config_load(spark, source)


def test_routing_writes_all_sink_types_and_setup_preserves_data(
    spark, source, tmp_path, caplog
):
    output = str(tmp_path / "output")
    dim_table_setup(spark, source, output, dimension_schema="shop_dims")
    assert "dim_coupon" in caplog.text
    assert not spark.catalog.tableExists("shop_dims.dim_coupon")
    properties = dict(spark.sql("SHOW TBLPROPERTIES shop_dims.dim_user").collect())
    assert (properties["primary_key"], properties["table_options"]) == ("id", "SALT=2")

    settings = StreamSettings(
        output, until_caught_up=True, dimension_schema="shop_dims"
    )
    db_change_route_stream(spark, source, settings)
    dim_table_setup(spark, source, output, dimension_schema="shop_dims")

    facts = spark.read.parquet(f"{output}/routed/*/*/sink_type=kafka/sink=dwd_order")
    comments = spark.read.parquet(f"{output}/analytic/table-ads_comment")
    rejected = spark.read.parquet(f"{output}/set_aside")
    assert collect_sorted_tuples(spark.table("shop_dims.dim_user")) == [("7", "ann")]
    assert collect_sorted_tuples(facts, "payload") == [('{"id":1,"total":2.5}',)]
    assert collect_sorted_tuples(comments, "id", "stars") == [("3", "5")]
    assert collect_sorted_tuples(rejected, "seq", "reason") == [
        (2, "no_key"),
        (5, "unrouted"),
        (6, "empty_data"),
    ]


def test_backfill_rerun_overwrites_each_sink_table(spark, source, tmp_path):
    output = str(tmp_path / "output")
    fact_tables_backfill(spark, source, output)
    add_file(
        source,
        "table_process",
        [(5, "order_info", "insert", "kafka", "dwd_order", "note")],
    )
    fact_tables_backfill(spark, source, output)

    orders = read_published(spark, f"{output}/kafka/table-dwd_order")
    comments = read_published(spark, f"{output}/clickhouse/table-ads_comment")
    assert collect_sorted_tuples(orders) == [(3, "20240301", 5, "unlisted")]
    assert collect_sorted_tuples(comments, "_arrival_day", "id", "stars") == [
        ("20240302", "3", "5")
    ]
