"""Parse, validate and split raw app records. All steps support batch and streaming DataFrames.

A valid record is a *start record* if its ``start`` object is non-empty, and a *page record*
otherwise. Only page records have displays and actions. A page record with a page and no previous
page is an *entry*, the first page of a visit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    size,
    struct,
    to_json,
    when,
)

from streamlayers.functions import json_text
from streamlayers.functions.days import HOUR_MS, arrival_ms, to_local_day
from streamlayers.operators.parsing import with_parsed_body

# Detail-layer (DWD) topic for each message type.
TOPICS = {
    "start": "dwd_start_log",
    "page": "dwd_page_log",
    "display": "dwd_display_log",
}

ITEM_PAGE = "goods_detail"

# Maximum clock skew between client and broker for a record to count as timely.
CLOCK_TOLERANCE_MS = HOUR_MS

_BASE_SCHEMA = """
    ts STRING,
    common STRUCT<
        mid STRING, is_new STRING, uid STRING, area STRING, channel STRING, version STRING>,
    start MAP<STRING, STRING>,
    page STRUCT<
        page_id STRING, last_page_id STRING, item STRING, keyword STRING, during_ms STRING>,
    err STRUCT<error_code STRING>"""
_SCHEMA_WITHOUT_ITEMS = f"{_BASE_SCHEMA}, displays ARRAY<STRUCT< >>"
_SCHEMA_WITH_ITEMS = f"""{_BASE_SCHEMA},
    displays ARRAY<STRUCT<item STRING, display_type STRING, `order` STRING>>,
    actions ARRAY<STRUCT<action_id STRING, item STRING>>"""

_INTEGER_FIELDS = {
    "ts": "body.ts",
    "loading_ms": "body.start.loading_ms",
    "during_ms": "body.page.during_ms",
}

# A field of the wrong type parses as null, so only the raw JSON shows whether it was present.
_FAULT_EXPR = """CASE
    WHEN body IS NULL THEN 'not_json'
    WHEN mid IS NULL THEN 'no_device'
    WHEN ts IS NULL AND (body.ts IS NOT NULL OR claimed = '1') THEN 'bad_ts'
    WHEN is_start THEN NULL
    WHEN irregular AND body.start IS NULL
        AND try_variant_get(try_parse_json(value), '$.start', 'string') IS NOT NULL
        THEN 'bad_start'
    WHEN irregular AND body.displays IS NULL
        AND try_variant_get(try_parse_json(value), '$.displays', 'string') IS NOT NULL
        THEN 'bad_displays'
    WHEN array_size(body.displays) > 0
        AND (body.page IS NULL OR exists(body.displays, shown -> shown IS NULL))
        THEN 'bad_displays'
END"""

# Matches the raw text of every record with is_new = "1", so it can filter rows before parsing.
_NEW_VISITOR_PREFILTER = (
    r"""value RLIKE r'"is_new"\s*:\s*"?1' OR contains(value, r'\u00')"""
)


def parse_records(
    messages: DataFrame, zone: str = "UTC", items: bool = False
) -> DataFrame:
    """Add typed columns and a ``fault`` (null for a valid record) to raw messages.

    ``claimed`` is the raw new-visitor flag, and ``day`` is the date of ``ts`` in ``zone``.
    The ``displays``, ``actions`` and ``clicked_items`` arrays are the most expensive to parse, so
    they are added only if ``items`` is true.
    """
    int_columns = {
        name: json_text.to_integer(col(path)) for name, path in _INTEGER_FIELDS.items()
    }
    records = (
        with_parsed_body(
            messages, _SCHEMA_WITH_ITEMS if items else _SCHEMA_WITHOUT_ITEMS
        )
        .withColumns(int_columns)
        .withColumn("day", to_local_day(col("ts"), zone))
        .selectExpr(
            "*",
            "body.common.mid",
            "body.common.is_new AS claimed",
            "body.common.uid",
            "body.common.area",
            "body.common.channel",
            "body.common.version",
            "body.start.entry AS entry",
            "body.page.page_id",
            "body.page.last_page_id",
            "body.page.item AS page_item",
            "body.page.keyword",
            "body.err.error_code",
            "(size(body.start) > 0) IS TRUE AS is_start",
        )
        .selectExpr(
            "*",
            f"{_FAULT_EXPR} AS fault",
            f"{_NEW_VISITOR_PREFILTER} AS may_claim",
            "NOT is_start AND page_id IS NOT NULL AND last_page_id IS NULL AS is_entry",
            "IF(is_start, 0, ifnull(array_size(body.displays), 0)) AS n_displays",
        )
    )
    if items:
        records = records.selectExpr(
            "*",
            "IF(is_start, array(), ifnull(body.displays, array())) AS displays",
            "IF(is_start, array(), ifnull(body.actions, array())) AS actions",
        ).withColumn("clicked_items", array_distinct(items_for_action("click")))
    return records.drop("body")


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter("fault IS NULL")


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with ``fault`` renamed to ``reason``."""
    return records.filter("fault IS NOT NULL").withColumnRenamed("fault", "reason")


def items_for_action(action_id: str) -> Column:
    """Return the non-null items from a record's actions that match ``action_id``."""
    matching_actions = F.filter(
        "actions",
        lambda action: (action["action_id"] == action_id) & action["item"].isNotNull(),
    )
    return matching_actions["item"]


def is_item_view() -> Column:
    return ~col("is_start") & (col("page_id") == ITEM_PAGE) & isnotnull("page_item")


def classify_timeliness() -> Column:
    """Compare event time with arrival time to label a record timely, late, early or untimed."""
    lag = arrival_ms() - col("ts")
    return (
        when(lag.isNull(), "untimed")
        .when(lag > CLOCK_TOLERANCE_MS, "late")
        .when(lag < -CLOCK_TOLERANCE_MS, "early")
        .otherwise("timely")
    )


def explode_displays(records: DataFrame) -> DataFrame:
    """Return one row per display with ``pos``, ``item``, ``display_type`` and ``display_order``."""
    displays = records.selectExpr("*", "posexplode(displays) AS (pos, shown)")
    order = json_text.to_integer(col("shown.order")).alias("display_order")
    return displays.select("*", "shown.item", "shown.display_type", order).drop(
        "displays", "shown"
    )


def build_impressions(records: DataFrame) -> DataFrame:
    """Return displays with an item, setting ``clicked`` if the same record has a click on it."""
    displays = explode_displays(records).filter("item IS NOT NULL")
    return displays.withColumn("clicked", array_contains("clicked_items", col("item")))


def select_split_inputs(records: DataFrame, *id_columns: str) -> DataFrame:
    """Select the columns needed for flag repair and ``split_messages``.

    ``records`` must be parsed with ``items=True``.
    """
    return records.selectExpr(
        *id_columns,
        "value",
        "irregular",
        "fault",
        "mid",
        "may_claim",
        "claimed",
        "ts",
        "day",
        "is_start",
        "page_id",
        "displays.item AS display_items",
    )


def split_messages(records: DataFrame, *id_columns: str) -> DataFrame:
    """Split valid records into start, page and display messages in a single pass.

    ``records`` come from ``select_split_inputs`` and include the repaired ``is_new``.
    ``id_columns`` identify a record; ``pos`` is the display index, or -1 for the record itself.
    A display message contains only the array element, with ``page_id`` overwritten by that of the
    parent record.
    """
    value = col("value")
    protected = json_text.protect_numbers(value, only_if=col("irregular"))
    displays = when(
        size("display_items") > 0,
        from_json(protected, "displays ARRAY<STRING>")["displays"],
    ).otherwise(array())
    page_id_json = to_json(struct("page_id"), {"ignoreNullFields": "true"})
    exploded = (
        records.withColumns(
            {"parts": concat(array(value), displays), "stamp": page_id_json}
        )
        .selectExpr("*", "posexplode_outer(parts) AS (slot, part)")
        .selectExpr("*", "slot - 1 AS pos")
    )

    is_display = col("pos") >= 0
    without_page_id = when(is_display, json_text.drop_field(col("part"), "page_id"))
    display_json = json_text.restore_numbers(
        json_text.merge_objects(col("stamp"), col("bare"))
    )
    topic = (
        when(is_display, TOPICS["display"])
        .when(col("is_start"), TOPICS["start"])
        .otherwise(TOPICS["page"])
    )
    return exploded.withColumn("bare", without_page_id).select(
        topic.alias("topic"),
        *id_columns,
        "pos",
        "mid",
        "is_new",
        "page_id",
        get("display_items", "pos").alias("item"),
        when(is_display, display_json).otherwise(col("part")).alias("value"),
    )
