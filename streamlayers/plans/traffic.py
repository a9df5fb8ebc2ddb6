"""Reports on visitor traffic and in-app navigation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    lag,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from streamlayers.functions.days import MINUTE_MS, days_between
from streamlayers.functions.json_text import may_contain_any
from streamlayers.operators.app_log import ITEM_PAGE
from streamlayers.operators.graphs import connected_components
from streamlayers.operators.skew import deduplicate_messages, lookup
from streamlayers.operators.visitors import (
    first_claim_seq,
    aggregate_device_days,
    with_first_day,
)
from streamlayers.sinks.tables import publish
from streamlayers.sources.feeds import get_last_arrival_day, read_valid_records
from streamlayers.storage import materialize

FUNNEL_PAGES = (ITEM_PAGE, "cart", "checkout", "payment")


def daily_visitors(spark: SparkSession, source: str, zone: str = "UTC") -> DataFrame:
    """Compute the shop's key traffic metrics per day in time zone ``zone``.

    New and returning devices are classified by the repaired flag; ``claimed_new_devices`` uses the
    client-reported flag. Launch and page view counts include duplicate records.
    """
    # Grouping sets produce a row per device and day and a row per user and day in one scan.
    daily_activity = (
        read_valid_records(spark, source, zone=zone)
        .filter("ts IS NOT NULL")
        .groupingSets([("day", "mid"), ("day", "uid")], "day", "mid", "uid")
        .agg(
            first_claim_seq(),
            count_if("is_start").alias("launches"),
            count_if(~col("is_start")).alias("page_views"),
        )
    )
    is_device = isnotnull("mid")
    is_new = col("day").eqNullSafe(col("first_day"))
    return (
        with_first_day(daily_activity, "mid", "uid")
        .groupBy("day")
        .agg(
            count("mid").alias("devices"),
            count_if(is_device & is_new).alias("new_devices"),
            count_if(is_device & ~is_new).alias("returning_devices"),
            count_if(is_device & isnotnull("claim_seq")).alias("claimed_new_devices"),
            count("uid").alias("users"),
            F.sum(when(is_device, col("launches"))).alias("launches"),
            F.sum(when(is_device, col("page_views"))).alias("page_views"),
        )
    )


def _merge_visit_summaries(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge partial session aggregates, grouping by ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("launches").alias("launches"),
        F.sum("page_views").alias("page_views"),
        F.sum("n_displays").alias("n_displays"),
        F.min("entry_page").alias("entry_page"),
        F.max("exit_page").alias("exit_page"),
        F.sum("dwell_ms").alias("dwell_ms"),
    )


def visit_sessions(
    spark: SparkSession, source: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize the log, returning each session's time range, entry and exit pages, and totals.

    Records are deduplicated, and inactivity longer than ``gap_minutes`` ends a session. Records are
    pre-aggregated into time buckets as long as the gap, so no bucket spans two sessions. Only the
    buckets are sorted: at most 48 per device and day at the default gap, even for a hot device.
    """
    gap_ms = gap_minutes * MINUTE_MS
    timestamped = read_valid_records(spark, source).filter("ts IS NOT NULL")
    records = deduplicate_messages(
        timestamped, "mid", "ts", "is_start", "n_displays", "page_id", "during_ms"
    )

    ts, is_page = col("ts"), ~col("is_start")
    page = when(is_page & isnotnull("page_id"), struct("ts", "seq", "page_id"))
    record_metrics = {
        "start_ts": ts,
        "end_ts": ts,
        "launches": col("is_start").cast("int"),
        "page_views": is_page.cast("int"),
        "entry_page": page,
        "exit_page": page,
        "dwell_ms": zeroifnull(when(is_page, col("during_ms"))),
    }
    time_buckets = _merge_visit_summaries(
        records.withColumns(record_metrics), "mid", floor(ts / gap_ms).alias("slot")
    )

    device_window = Window.partitionBy("mid").orderBy("slot")
    inactivity_ms = col("start_ts") - lag("end_ts").over(device_window)
    sessionized = time_buckets.withColumn("pause_ms", inactivity_ms).withColumn(
        "visit", count_if(col("pause_ms") > gap_ms).over(device_window)
    )
    page_ids = {
        column: col(column)["page_id"] for column in ("entry_page", "exit_page")
    }
    return (
        _merge_visit_summaries(sessionized, "mid", "visit")
        .withColumns(page_ids)
        .drop("visit")
    )


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count page-to-page transitions. A null ``from_page`` marks an entry into the app.

    ``share`` is the fraction of all transitions from the same page. Records are deduplicated.
    """
    candidates = read_valid_records(spark, source).filter(may_contain_any("page_id"))
    page_views = candidates.filter("NOT is_start AND page_id IS NOT NULL")
    # Wrap the join key in a struct so that the join is null-safe for app entries.
    transitions = materialize(
        deduplicate_messages(page_views, "mid", "last_page_id", "page_id")
        .groupBy("last_page_id", "page_id")
        .agg(count("*").alias("n_moves"), count_distinct("mid").alias("devices"))
        .withColumn("origin", struct("last_page_id"))
    )
    totals = transitions.groupBy("origin").agg(F.sum("n_moves").alias("n_leaving"))
    return lookup(transitions, totals, "origin").selectExpr(
        "last_page_id AS from_page",
        "page_id AS to_page",
        "n_moves",
        "devices",
        "n_moves / n_leaving AS share",
    )


def purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the devices reaching each funnel step per day, split by new and returning devices.

    The steps are item page, cart, checkout and payment, each strictly after the previous one. A
    device's first item view and last payment of the day bound the widest possible interval, so a
    single join of carts and checkouts to these two timestamps evaluates all four steps without
    sorting any records.
    """
    keys = ["mid", "day"]
    ts = col("ts")
    events = materialize(
        read_valid_records(spark, source)
        .filter(col("may_claim") | may_contain_any(*FUNNEL_PAGES))
        .filter("ts IS NOT NULL")
        .selectExpr(
            *keys, "seq", "ts", "claimed", "IF(is_start, NULL, page_id) AS page"
        )
    )
    view_ts, cart_ts, checkout_ts, payment_ts = (
        when(col("page") == page, ts) for page in FUNNEL_PAGES
    )

    device_days = events.groupBy(keys).agg(
        first_claim_seq(),
        F.min(view_ts).alias("first_view"),
        F.max(payment_ts).alias("last_payment"),
    )
    funnel_entries = materialize(
        with_first_day(device_days, "mid")
        .filter("first_view IS NOT NULL")
        .selectExpr(
            *keys, "day <=> first_day AS is_new_device", "first_view", "last_payment"
        )
    )
    middle_steps = events.filter(coalesce(cart_ts, checkout_ts).isNotNull()).select(
        *keys, "ts", "page"
    )
    funnel_progress = (
        lookup(middle_steps.distinct(), funnel_entries, *keys, how="inner")
        .groupBy(*keys, "is_new_device")
        .agg(
            F.min(when(ts > col("first_view"), cart_ts)).alias("first_cart"),
            F.max(checkout_ts).alias("last_checkout"),
            F.max(when(ts < col("last_payment"), checkout_ts)).alias(
                "last_paid_checkout"
            ),
        )
    )

    first_cart = col("first_cart")
    funnel = funnel_entries.unionByName(funnel_progress, allowMissingColumns=True)
    return funnel.groupBy("day", "is_new_device").agg(
        count("first_view").alias("viewed"),
        count(first_cart).alias("carted"),
        count_if(col("last_checkout") > first_cart).alias("checked_out"),
        count_if(col("last_paid_checkout") > first_cart).alias("paid"),
    )


def new_visitor_retention(spark: SparkSession, source: str, days: int = 7) -> DataFrame:
    """Compute retention for each daily cohort of new devices over its first ``days`` days.

    A device counts as retained on exactly the days on which it sends a record. Days after the end
    of the log are omitted rather than reported as zero.
    """
    active_by_age = array(*(count_if(col("age") == age) for age in range(days + 1)))
    cohorts = (
        aggregate_device_days(read_valid_records(spark, source))
        .filter("first_day IS NOT NULL")
        .withColumn("age", days_between("first_day", "day"))
        .groupBy(col("first_day").alias("cohort_day"))
        .agg(active_by_age.alias("active"))
    )
    observed_days = days_between("cohort_day", get_last_arrival_day(spark, source))
    return (
        cohorts.select("*", posexplode("active").alias("days_after", "retained"))
        .filter(col("days_after").between(1, observed_days))
        .selectExpr(
            "cohort_day",
            "days_after",
            "active[0] AS cohort_size",
            "retained",
            "retained / active[0] AS retention",
        )
    )


def app_release_health(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily launch and error metrics per app version to detect slow or failing releases.

    Ties for the most frequent error code go to the lexicographically smallest code.
    """
    keys = ["day", "version"]
    # One scan yields a row per device and a row per error code, for each day and version.
    metrics = (
        read_valid_records(spark, source)
        .filter("ts IS NOT NULL")
        .withColumn("failed", isnotnull("error_code"))
        .groupingSets(
            [(*keys, "mid"), (*keys, "error_code")], *keys, "mid", "error_code"
        )
        .agg(
            count_if("is_start").alias("launches"),
            F.sum("loading_ms").alias("loading_ms"),
            count("loading_ms").alias("timed_launches"),
            count_if("failed").alias("n_errors"),
        )
    )
    is_device = isnotnull("mid")

    def sum_over_devices(column: str) -> Column:
        return F.sum(when(is_device, col(column)))

    code_rank = when(isnotnull("error_code"), struct(-col("n_errors"), "error_code"))
    return metrics.groupBy(keys).agg(
        count("mid").alias("devices"),
        sum_over_devices("launches").alias("launches"),
        try_divide(
            sum_over_devices("loading_ms"), sum_over_devices("timed_launches")
        ).alias("mean_loading_ms"),
        sum_over_devices("n_errors").alias("n_errors"),
        count_if(is_device & (col("n_errors") > 0)).alias("devices_with_error"),
        min_by("error_code", code_rank).alias("top_error_code"),
    )


def device_user_identity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve devices to visitor identities, so that a person with several devices counts once.

    A visitor is a connected component of devices linked by shared sign-ins, identified by its
    minimum device id. Edges link each user's devices to that user's minimum device id, which yields
    the same components as linking every pair.
    """
    device_users = materialize(
        read_valid_records(spark, source).select("mid", "uid").distinct()
    )
    signed_in = device_users.filter("uid IS NOT NULL")
    users = signed_in.groupBy("uid").agg(F.min("mid").alias("low"))
    edges = (
        lookup(signed_in, users, "uid")
        .filter("mid != low")
        .selectExpr("mid AS high", "low")
    )
    components = connected_components(edges).withColumnRenamed("high", "mid")

    # Attribute each user to its minimum device id so that it is counted once per visitor.
    user_counts = users.groupBy(col("low").alias("mid")).agg(
        count("*").alias("own_users")
    )
    devices = materialize(
        device_users.select("mid")
        .distinct()
        .join(components, "mid", "left")
        .join(user_counts, "mid", "left")
        .select("mid", coalesce("low", "mid").alias("visitor_id"), "own_users")
    )
    component_sizes = devices.groupBy("visitor_id").agg(
        count("*").alias("n_devices"), zeroifnull(F.sum("own_users")).alias("n_users")
    )
    identities = lookup(devices, component_sizes, "visitor_id").select(
        "mid", "visitor_id", "n_devices", "n_users"
    )
    return publish(identities, output, "device_user_identity")
