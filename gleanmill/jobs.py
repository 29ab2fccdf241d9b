"""Registry of the jobs that can be run by name."""

from gleanmill.plans.accounts import (
    changes,
    database,
    exports,
    groups,
    inspection,
    masking,
    master,
)
from gleanmill.plans.activity import (
    compaction,
    daily,
    estimates,
    events,
    journeys,
    trends,
)
from gleanmill.plans.contacts import corrections, entities, evidence, learning, linking
from gleanmill.plans.orders import demand, documents, outlook, point_in_time, revenue
from gleanmill.plans.pages import content, crawl, offers, refresh, search
from gleanmill.plans.payments import loading, monitoring, replay, settlement
from gleanmill.plans.readings import meters
from gleanmill.plans.sales import archive, quality, rankings, reports
from gleanmill.plans.warehouse import dependencies, erasure, history, join_keys, star
from gleanmill.streaming import accounts, activity, alerts, payments

# Batch jobs that read the source tables in a data directory.
BATCH_JOBS = (
    reports.revenue_by_region_year,
    reports.order_value_rollup,
    reports.monthly_revenue_bridge,
    reports.time_to_next_order,
    rankings.top_customers_by_nation,
    rankings.rfm_scores,
    rankings.abc_product_classes,
    quality.validate_line_items,
    quality.profile_orders,
    inspection.profile_extract_patterns,
    inspection.account_id_overlap,
    master.conform_account_extracts,
    master.consolidate_accounts,
    master.union_account_sources,
    master.account_overview,
    changes.sync_account_snapshot,
    changes.build_account_history,
    groups.account_group_roots,
    groups.roll_up_account_balances,
    groups.cluster_accounts,
    exports.export_account_documents,
    masking.publish_masked_accounts,
    linking.match_contacts_to_accounts,
    linking.merge_contact_fields,
    linking.resolve_contact_entities,
    entities.refresh_contact_entities,
    corrections.split_contact_entities,
    evidence.assign_contacts_one_to_one,
    evidence.estimate_match_weights,
    learning.learn_record_matcher,
    loading.parse_raw_records,
    loading.load_payment_feeds,
    replay.replay_quarantine,
    settlement.reconcile_payments_with_orders,
    settlement.age_receivables,
    settlement.settle_oldest_orders_first,
    settlement.find_double_payments,
    monitoring.feed_quality_by_day,
    monitoring.feed_outages,
    monitoring.sample_records_for_audit,
    documents.flatten_order_docs,
    documents.load_order_lines,
    point_in_time.convert_order_currency,
    point_in_time.segment_at_order_time,
    revenue.explain_revenue_change,
    demand.pivot_units_by_month,
    demand.top_products_with_ties,
    demand.basket_pairs,
    outlook.predict_repeat_orders,
    outlook.forecast_category_demand,
    events.discover_json_fields,
    events.flatten_event_props,
    events.enrich_activity,
    daily.update_daily_activity,
    trends.activity_cube,
    trends.hourly_event_trend,
    trends.monthly_value_drift,
    journeys.sessionize_activity,
    journeys.peak_concurrent_sessions,
    journeys.event_transitions,
    journeys.mine_event_paths,
    journeys.conversion_funnel,
    journeys.cohort_retention,
    journeys.rolling_active_accounts,
    journeys.campaign_attribution,
    estimates.profile_activity_approx,
    estimates.approx_unique_accounts,
    estimates.approx_delay_quantiles,
    estimates.approx_frequent_keys,
    content.extract_page_text,
    content.extract_page_links,
    content.deduplicate_fetched_pages,
    content.page_change_rates,
    content.rank_pages_by_links,
    content.find_link_rings,
    search.search_collected_pages,
    refresh.refresh_page_index,
    crawl.plan_next_crawl,
    offers.collect_page_offers,
    offers.offer_price_history,
    offers.index_offer_prices,
    offers.compare_offers_with_catalog,
    offers.fuse_conflicting_prices,
    offers.consolidate_price_sources,
    meters.correlate_readings,
    meters.sliding_reading_metrics,
    meters.reading_outliers,
    meters.resample_readings,
    meters.find_level_shifts,
    meters.impute_missing_readings,
    join_keys.discover_join_keys,
    dependencies.discover_dependencies,
    star.build_star_schema,
    history.revenue_by_segment_at_the_time,
    erasure.erase_deleted_accounts,
)

# Jobs that ingest from exports, delivered files or a database.
IMPORT_JOBS = (
    database.copy_accounts,
    archive.read_order_exports,
    events.read_event_exports,
    loading.read_landed_records,
    compaction.compact_events,
    compaction.look_up_account_events,
)

# Streaming jobs that read from a landing directory.
STREAMING_JOBS = (
    activity.ingest_events,
    activity.track_hourly_activity,
    activity.track_territory_sales,
    activity.track_sessions,
    activity.pair_clicks_with_purchases,
    payments.route_payments,
    accounts.follow_account_changes,
    alerts.watch_meters,
)
