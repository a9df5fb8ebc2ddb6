"""All jobs by name. Each takes a session and the folder of the input tables."""

from streamlayers.models import clicks, recommendations, returns, scripts, segments
from streamlayers.plans import (
    dimensions,
    feed_quality,
    integrity,
    log_detail,
    lookups,
    merchandising,
    orders,
    routing,
    sketches,
    traffic,
    visitor_flags,
)
from streamlayers.streaming import (
    anomalies,
    change_routing,
    counts,
    log_split,
    parsed_layer,
    resends,
    takeover,
    visitors,
)
from streamlayers.streaming import orders as order_streams
from streamlayers.streaming import traffic as traffic_streams

STREAMING_JOBS = (
    log_split.raw_log_landing_stream,
    log_split.log_split_stream,
    parsed_layer.log_parse_stream,
    parsed_layer.db_parse_stream,
    takeover.log_takeover_stream,
    takeover.visitor_flag_resume_stream,
    visitors.visitor_flag_expiring_stream,
    visitors.unique_visitor_stream,
    change_routing.db_change_intake_stream,
    change_routing.db_change_route_stream,
    change_routing.db_route_refresh_stream,
    change_routing.dim_upsert_stream,
    resends.log_resend_dedup_stream,
    resends.db_resend_dedup_stream,
    counts.log_route_counts_stream,
    counts.db_route_counts_stream,
    counts.top_displayed_items_stream,
    counts.item_reach_approx_stream,
    traffic_streams.visitor_stats_window_stream,
    traffic_streams.bounce_detect_stream,
    order_streams.order_wide_stream,
    order_streams.order_payment_timeout_stream,
    order_streams.province_order_stats_stream,
    anomalies.feed_volume_anomaly_stream,
)

BATCH_JOBS = (
    log_detail.log_quarantine,
    log_detail.log_quarantine_recover,
    log_detail.log_split_backfill,
    log_detail.start_log_detail,
    log_detail.page_log_detail,
    log_detail.display_log_detail,
    visitor_flags.visitor_flag_repair,
    visitor_flags.visitor_first_day_merge,
    visitor_flags.visitor_flag_repair_event_time,
    visitor_flags.visitor_flag_repair_local_day,
    visitor_flags.visitor_flag_audit,
    routing.route_config_load,
    routing.route_config_check,
    routing.dim_table_setup,
    routing.fact_tables_backfill,
    routing.db_change_quarantine,
    routing.route_edit_backfill,
    lookups.dim_key_lookup,
    dimensions.dim_patch_merge,
    dimensions.dim_full_load_merge,
    dimensions.dim_user_history,
    dimensions.source_table_mirror,
    dimensions.db_column_audit,
    feed_quality.arrival_lag_report,
    feed_quality.log_field_profile,
    feed_quality.landing_topic_reconcile,
    feed_quality.db_schema_drift,
    integrity.db_transaction_check,
    integrity.dim_missed_change_check,
    integrity.fact_orphan_check,
    traffic.daily_visitors,
    traffic.visit_sessions,
    traffic.page_transitions,
    traffic.purchase_funnel,
    traffic.new_visitor_retention,
    traffic.app_release_health,
    traffic.device_user_identity,
    merchandising.display_click_through,
    merchandising.search_keyword_stats,
    merchandising.item_daily_stats,
    merchandising.category_sales_rollup,
    merchandising.item_browse_rank,
    orders.order_lifecycle,
    orders.order_line_as_of,
    orders.order_click_attribution,
    orders.channel_conversion,
    sketches.rolling_devices_approx,
    sketches.page_dwell_quantiles_approx,
    sketches.hot_devices_approx,
    clicks.display_click_model,
    returns.new_visitor_return_model,
    recommendations.item_recommendations,
    segments.device_segments,
    scripts.scripted_device_detect,
)

JOBS = {job.__name__: job for job in (*STREAMING_JOBS, *BATCH_JOBS)}
