"""Merchandising reports on item impressions, searches, browsing and sales."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    size,
    some,
    split,
    struct,
    translate,
    when,
)

from streamlayers.functions.days import MINUTE_MS, to_local_day
from streamlayers.functions.json_text import may_contain_any
from streamlayers.operators.app_log import (
    ITEM_PAGE,
    items_for_action,
    is_item_view,
    build_impressions,
)
from streamlayers.operators.changes import (
    integer_field,
    cell,
    exact_total,
    get_first_inserts,
    line_cents,
)
from streamlayers.operators.graphs import find_ancestors, page_rank
from streamlayers.operators.sequences import Previous, with_window_columns
from streamlayers.operators.skew import deduplicate_messages
from streamlayers.sources.feeds import read_all_changes, read_valid_records
from streamlayers.sources.tables import read_table
from streamlayers.storage import materialize


def display_click_through(spark: SparkSession, source: str) -> DataFrame:
    """Compute the click-through rate per display slot (page, display type and position).

    A display counts as clicked if the same record has a click on its item. Resent records are
    deduplicated.
    """
    records = read_valid_records(spark, source, items=True).filter(
        may_contain_any("displays")
    )
    return (
        build_impressions(
            deduplicate_messages(records, "page_id", "displays", "clicked_items")
        )
        .groupBy("page_id", "display_type", "pos")
        .agg(count("*").alias("n_displays"), count_if("clicked").alias("n_clicked"))
        .withColumn("click_rate", col("n_clicked") / col("n_displays"))
    )


def search_keyword_stats(spark: SparkSession, source: str) -> DataFrame:
    """Count searches, distinct devices and searches with a click, per day and search word.

    Queries are tokenized on whitespace, only ASCII letters are lowercased, and each word counts
    once per search.
    """
    lowercased = translate("keyword", ascii_uppercase, ascii_lowercase)
    words = array_distinct(array_remove(split(lowercased, r"[ \t\r\n]+"), ""))
    return (
        read_valid_records(spark, source, items=True)
        .filter(may_contain_any("keyword"))
        .filter("NOT is_start AND ts IS NOT NULL")
        .withColumn("word", explode(words))
        .groupBy("day", "word")
        .agg(
            count("*").alias("searches"),
            count_distinct("mid").alias("devices"),
            count_if(size("clicked_items") > 0).alias("searches_clicked"),
        )
    )


def item_daily_stats(spark: SparkSession, source: str) -> DataFrame:
    """Combine each item's daily engagement from the app log with its sales and refunds.

    The two feeds are unioned and aggregated once, avoiding a skewed join on hot items. Sums that
    overflow BIGINT are null.
    """
    interactions = {
        "n_displays": col("displays.item"),
        "n_clicks": items_for_action("click"),
        "n_cart_adds": items_for_action("cart_add"),
        "n_views": when(is_item_view(), array("page_item")),
    }
    browsing = (
        read_valid_records(spark, source, items=True)
        .filter(may_contain_any("item"))
        .select("day", posexplode(array(*interactions.values())).alias("kind", "items"))
        .select("day", "kind", explode("items").alias("item"))
    )

    is_order_line = col("source_table") == "order_detail"
    sales_metrics = {
        "units": when(is_order_line, integer_field("sku_num")),
        "order_cents": when(is_order_line, line_cents()),
        "refund_cents": when(~is_order_line, integer_field("refund_cents")),
    }
    sales = get_first_inserts(
        read_all_changes(spark, source),
        ["order_detail", "order_refund_info"],
        cell("sku_id").alias("item"),
        *(metric.alias(name) for name, metric in sales_metrics.items()),
    ).select(to_local_day(col("ts") * 1000).alias("day"), "item", *sales_metrics)

    return (
        browsing.unionByName(sales, allowMissingColumns=True)
        .dropna(subset=["day", "item"])
        .groupBy("day", "item")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(interactions)
            ),
            *map(exact_total, sales_metrics),
        )
    )


def _aggregate_sales_by_category(spark: SparkSession, source: str) -> DataFrame:
    order_lines = get_first_inserts(
        read_all_changes(spark, source),
        ["order_detail"],
        cell("sku_id").alias("id"),
        line_cents(),
    )
    return (
        order_lines.groupBy("id")
        .agg(count("*").alias("n_lines"), F.sum("amount_cents").alias("amount_cents"))
        .join(read_table(spark, source, "dim_sku_info"), "id")
        .groupBy(col("category_id").alias("node"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("amount_cents").alias("amount_cents"),
        )
    )


def category_sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales for each category, including all of its subcategories.

    Order lines are aggregated per category before being joined to the hierarchy. Parent traversal
    stops at an unknown category or a cycle; ``in_loop`` flags the categories whose parents need
    fixing. Amounts that overflow BIGINT are null.
    """
    categories = read_table(spark, source, "dim_base_category")
    known_ids = categories.selectExpr("id AS ancestor")
    parents = categories.selectExpr("id AS node", "parent_id AS ancestor")
    ancestors = find_ancestors(parents.join(known_ids, "ancestor", "left_semi"))

    is_own_ancestor = col("ancestor") == col("node")
    hierarchy_stats = ancestors.groupBy(col("node").alias("id")).agg(
        count_if(~is_own_ancestor).cast("int").alias("n_ancestors"),
        some(is_own_ancestor).alias("in_loop"),
    )
    totals = (
        ancestors.filter(~is_own_ancestor)
        .union(categories.select("id", "id"))
        .join(_aggregate_sales_by_category(spark, source), "node", "left")
        .groupBy(col("ancestor").alias("id"))
        .agg(exact_total("n_lines"), exact_total("amount_cents"))
    )
    return (
        categories.select("id", "name")
        .join(hierarchy_stats, "id", "left")
        .join(totals, "id")
        .fillna({"n_ancestors": 0, "in_loop": False})
        .withColumnRenamed("id", "category_id")
    )


def item_browse_rank(
    spark: SparkSession,
    source: str,
    gap_minutes: int = 30,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score items by running PageRank over visitors' browsing transitions.

    A transition is two consecutive views of different items on the same device, at most
    ``gap_minutes`` apart.
    """
    views = read_valid_records(spark, source).filter(
        may_contain_any(ITEM_PAGE) & is_item_view()
    )
    timestamped_views = materialize(
        views.filter("ts IS NOT NULL").select("mid", "ts", "seq", "page_item")
    )
    edges = (
        with_window_columns(
            timestamped_views,
            ["mid"],
            ["ts", "seq"],
            earlier=Previous(struct("ts", "page_item")),
        )
        .filter(col("ts") - col("earlier.ts") <= gap_minutes * MINUTE_MS)
        .selectExpr("earlier.page_item AS source", "page_item AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "item")
