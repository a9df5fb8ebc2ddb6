"""Batch jobs for order lifecycle, point-in-time pricing, attribution and conversion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    max_by,
    some,
    struct,
    when,
)

from streamlayers.functions.days import DAY_MS, HOUR_MS
from streamlayers.functions.json_text import may_contain_any, to_integer
from streamlayers.operators.changes import (
    integer_field,
    cell,
    change_order,
    get_first_inserts,
    is_delete,
    filter_row_changes,
)
from streamlayers.operators.sequences import as_of_join
from streamlayers.operators.skew import lookup
from streamlayers.operators.visitors import when_claimed_new
from streamlayers.sinks.tables import publish
from streamlayers.sources.feeds import read_all_changes, read_valid_records
from streamlayers.sources.tables import read_table
from streamlayers.storage import materialize

# Maps each stage's timestamp column to the order status that marks the stage.
STATUS_BY_TIMESTAMP_COLUMN = {
    "created_ts": "unpaid",
    "paid_ts": "paid",
    "shipped_ts": "shipped",
    "finished_ts": "finished",
}


def _aggregate_order_amounts(changes: DataFrame) -> DataFrame:
    is_payment = col("source_table") == "payment_info"
    payments_and_refunds = get_first_inserts(
        changes,
        ["payment_info", "order_refund_info"],
        cell("order_id"),
        when(is_payment, integer_field("amount_cents")).alias("paid"),
        when(~is_payment, integer_field("refund_cents")).alias("refunded"),
    )
    return payments_and_refunds.groupBy("order_id").agg(
        F.sum("paid").alias("paid_cents"), F.sum("refunded").alias("refund_cents")
    )


def order_lifecycle(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build an accumulating snapshot of orders for lead time and revenue analysis.

    Each row holds the latest status and total, when each stage was first reached, and the amounts
    paid and refunded. Orders whose latest change is a delete are excluded; orders with a missing
    insert are kept.
    """
    changes = read_all_changes(spark, source)
    order_changes = filter_row_changes(changes, "order_info").select(
        col("row_id").alias("order_id"),
        "ts",
        "seq",
        is_delete().alias("deleted"),
        cell("order_status").alias("status"),
        integer_field("total_cents"),
    )

    def get_first_status_ts(status: str) -> Column:
        return F.min(when((col("status") == status) & ~col("deleted"), col("ts")))

    orders = order_changes.groupBy("order_id").agg(
        max_by(struct("deleted", "status", "total_cents"), change_order()).alias(
            "last"
        ),
        *(
            get_first_status_ts(status).alias(column)
            for column, status in STATUS_BY_TIMESTAMP_COLUMN.items()
        ),
    )
    snapshot = (
        orders.filter("NOT last.deleted")
        .select(
            "order_id", "last.status", "last.total_cents", *STATUS_BY_TIMESTAMP_COLUMN
        )
        .join(_aggregate_order_amounts(changes), "order_id", "left")
        .fillna(0, ["paid_cents", "refund_cents"])
    )
    return publish(snapshot, output, "order_lifecycle")


def _build_item_versions(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return item versions effective from ``ts``. Stored rows have a null ``ts`` and sort first."""

    def build_version(
        origin: Column, list_cents: Column, category_id: Column
    ) -> Column:
        return struct(
            origin.alias("origin"),
            list_cents.alias("list_cents"),
            category_id.alias("category_id"),
        )

    change_struct = build_version(
        when(is_delete(), "deleted").otherwise("change"),
        when(~is_delete(), integer_field("price_cents")),
        when(~is_delete(), cell("category_id")),
    )
    change_versions = (
        filter_row_changes(changes, "sku_info")
        .filter("ts IS NOT NULL")
        .withColumn("version", change_struct)
        .groupBy(col("row_id").alias("sku_id"), "ts")
        .agg(max_by("version", "seq").alias("version"))
    )
    stored_struct = build_version(
        lit("stored"), to_integer(col("price_cents")), col("category_id")
    )
    initial_versions = stored.select(
        col("id").alias("sku_id"), stored_struct.alias("version")
    )
    return change_versions.unionByName(initial_versions, allowMissingColumns=True)


def order_line_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Compute each order line's discount from the list price in effect at order time.

    ``origin`` indicates whether list price and category come from a ``change`` or the ``stored``
    row, or whether the item was ``deleted`` or ``unknown``.
    """
    changes = read_all_changes(spark, source)
    order_lines = get_first_inserts(
        changes, ["order_detail"], cell("sku_id"), integer_field("price_cents")
    )
    priced_lines = as_of_join(
        order_lines.filter("ts IS NOT NULL").select(
            "row_id", "sku_id", "ts", "price_cents"
        ),
        _build_item_versions(changes, read_table(spark, source, "dim_sku_info")),
        keys=["sku_id"],
        time="ts",
        row_id="row_id",
        value="version",
    )
    return priced_lines.selectExpr(
        "row_id AS detail_id",
        "sku_id",
        "ts",
        "ifnull(version.origin, 'unknown') AS origin",
        "version.list_cents",
        "version.category_id",
        "version.list_cents - price_cents AS discount_cents",
    )


def _get_latest_user_clicks(records: DataFrame) -> DataFrame:
    """Return the latest ``click`` per user, item and millisecond timestamp."""
    matching_displays = F.filter(
        "displays", lambda display: display["item"] == col("sku_id")
    )
    display_type = get(matching_displays, 0)["display_type"].alias("display_type")
    return (
        records.filter(may_contain_any("click"))
        .dropna(subset=["uid", "ts"])
        .withColumn("sku_id", explode("clicked_items"))
        .withColumn("click", struct("ts", "seq", "page_id", display_type))
        .groupBy(col("uid").alias("user_id"), "sku_id", "ts")
        .agg(F.max("click").alias("click"))
    )


def order_click_attribution(
    spark: SparkSession, source: str, hours: int = 24
) -> DataFrame:
    """Attribute sales to a page and display type using last-click attribution.

    Each order line is attributed to the buyer's last click on the item in the preceding ``hours``.
    Lines without a matching click are also returned.
    """
    changes = read_all_changes(spark, source)
    orders = get_first_inserts(changes, ["order_info"], cell("user_id"))
    order_lines = get_first_inserts(
        changes, ["order_detail"], cell("order_id"), cell("sku_id")
    )
    buyers = orders.selectExpr("row_id AS order_id", "user_id")
    purchases = lookup(order_lines.filter("ts IS NOT NULL"), buyers, "order_id")

    matched = as_of_join(
        purchases.selectExpr(
            "row_id AS detail_id", "user_id", "sku_id", "ts * 1000 AS ts"
        ),
        _get_latest_user_clicks(read_valid_records(spark, source, items=True)),
        keys=["user_id", "sku_id"],
        time="ts",
        row_id="detail_id",
        value="click",
    )
    within_window = col("ts") - col("click.ts") <= hours * HOUR_MS
    return matched.withColumn("credit", when(within_window, col("click"))).selectExpr(
        "detail_id",
        "user_id",
        "sku_id",
        "credit.seq AS click_seq",
        "credit.page_id",
        "credit.display_type",
    )


def _get_new_device_users(records: DataFrame) -> DataFrame:
    """Return one row per new device and ``uid``, including a null ``uid``.

    Each row has the timestamp, day and channel of the device's first new-visitor claim.
    """
    device_users = materialize(
        records.withColumn(
            "claim", when_claimed_new(struct("seq", "ts", "day", "channel"))
        )
        .groupBy("mid", "uid")
        .agg(F.min("claim").alias("claim"))
    )
    installs = (
        device_users.filter("claim IS NOT NULL")
        .groupBy("mid")
        .agg(F.min("claim").alias("claim"))
    )
    return lookup(device_users.drop("claim"), installs, "mid", how="inner").selectExpr(
        "mid", "uid", "claim.ts", "claim.day AS first_day", "claim.channel"
    )


def channel_conversion(spark: SparkSession, source: str, days: int = 7) -> DataFrame:
    """Count new, signed-in and converted devices per first-visit day and install channel.

    A device converts if any of its users orders within ``days`` of its first new-visitor claim.
    Each device-user pair is joined only to that user's next order, not to all of their orders.
    """
    order_times = (
        get_first_inserts(
            read_all_changes(spark, source), ["order_info"], cell("user_id")
        )
        .selectExpr("user_id AS uid", "ts * 1000 AS ts", "ts * 1000 AS order_ms")
        .dropna()
        .distinct()
    )
    with_next_order = as_of_join(
        _get_new_device_users(read_valid_records(spark, source)),
        order_times,
        keys=["uid"],
        time="ts",
        row_id="mid",
        value="order_ms",
        forward=True,
    )
    devices = with_next_order.groupBy("mid", "first_day", "channel").agg(
        some(isnotnull("uid")).alias("signed_in"),
        some(col("order_ms") - col("ts") <= days * DAY_MS).alias("converted"),
    )
    return devices.groupBy("first_day", "channel").agg(
        count("*").alias("new_devices"),
        count_if("signed_in").alias("signed_in_devices"),
        count_if("converted").alias("converted_devices"),
    )
