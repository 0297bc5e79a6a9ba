"""Registry of the jobs available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from bloomtide.plans.dashboards import (
    chains,
    daily_tables,
    incremental_prices,
    market_mart,
    price_boards,
)
from bloomtide.plans.events import ceremonies, graduations, maintenance
from bloomtide.plans.ingest import (
    auction_archive,
    auction_catchup,
    auction_landing,
    calendar_export,
    calendar_landing,
    field_landing,
    file_loads,
    folder_loads,
    inferred_loads,
    live_fetch,
    typed_loads,
    weather_snapshot,
)
from bloomtide.plans.models import forecasts, lot_prices, price_factors, price_series
from bloomtide.plans.prices import (
    comparisons,
    event_effects,
    summaries,
    weather_effects,
)
from bloomtide.plans.quality import (
    auction_checks,
    auction_completeness,
    calendar_checks,
    feed_audits,
    sales_cleanup,
    weather_checks,
)
from bloomtide.streaming import auctions, outages, responses

Job = Callable[..., DataFrame]

_ENTRY_POINTS = (
    auction_archive.compact_auction_files,
    auction_catchup.auction_catchup,
    auction_landing.auction_daily_landing,
    calendar_export.calendar_cp949_export,
    calendar_landing.calendar_monthly_landing,
    calendar_landing.calendar_xml_records,
    file_loads.auction_files_load,
    file_loads.roster_cp949_load,
    inferred_loads.csv_schema_detection,
    inferred_loads.weather_table_load,
    live_fetch.fetch_feeds,
    live_fetch.fetch_range,
    live_fetch.refetch_feeds,
    field_landing.feeds_all_fields_landing,
    folder_loads.load_folders,
    typed_loads.event_list_load,
    typed_loads.graduation_counts_load,
    typed_loads.csv_load_report,
    weather_snapshot.weather_snapshot_refresh,
    ceremonies.ceremony_keyword_counts,
    ceremonies.graduation_season_profile,
    ceremonies.regional_graduation_demand,
    ceremonies.approx_graduating_schools,
    graduations.graduation_counts,
    maintenance.upsert_counts,
    maintenance.merge_event_list,
    maintenance.calendar_monthly_update,
    maintenance.backfill,
    chains.feeds_to_price_and_temp,
    chains.feeds_to_price_and_events,
    chains.warehouse_refresh,
    daily_tables.daily_avg_temp,
    daily_tables.daily_price_and_temp,
    daily_tables.daily_price_and_event_list,
    incremental_prices.daily_price_incremental_refresh,
    incremental_prices.daily_price_versions,
    market_mart.market_daily_mart,
    price_boards.item_daily_prices,
    price_boards.auction_rollup,
    price_boards.item_monthly_change,
    price_boards.top_varieties,
    auction_checks.auction_validation,
    sales_cleanup.auction_sales_cleanup,
    auction_checks.price_outliers,
    auction_checks.auction_arrival_lag,
    auction_checks.item_name_variants,
    auction_completeness.auction_missing_days,
    auction_completeness.auction_refetch_changes,
    auction_completeness.auction_cancellations,
    calendar_checks.calendar_current_entries,
    calendar_checks.calendar_refetch_changes,
    calendar_checks.event_count_reconciliation,
    calendar_checks.roster_calendar_coverage,
    feed_audits.auction_paging_audit,
    feed_audits.calendar_outstanding_requests,
    feed_audits.feed_response_report,
    feed_audits.feed_schema_drift,
    weather_checks.weather_revisions,
    weather_checks.weather_station_faults,
    weather_checks.weather_gap_fill,
    weather_checks.market_weather_coverage,
    comparisons.category_price_index,
    comparisons.grade_price_premium,
    comparisons.market_price_spread,
    event_effects.event_price_profile,
    event_effects.price_by_days_to_event,
    summaries.approx_price_quantiles,
    summaries.approx_frequent_varieties,
    summaries.auction_stratified_sample,
    weather_effects.price_by_temperature_band,
    weather_effects.price_temp_lag_correlation,
    weather_effects.cold_spell_prices,
    forecasts.item_price_forecast,
    forecasts.daily_volume_forecast,
    forecasts.price_spike_classifier,
    lot_prices.lot_price_model,
    price_factors.robust_temperature_slope,
    price_factors.item_price_drivers,
    price_factors.event_causal_effect,
    price_series.mix_adjusted_price_index,
    price_series.smoothed_market_prices,
    price_series.comoving_item_groups,
    price_series.variety_season_clusters,
    auctions.stream_daily_unit_price,
    auctions.stream_auction_redeliveries,
    auctions.stream_price_and_local_temp,
    auctions.stream_price_jump_alerts,
    outages.stream_feed_outages,
    responses.stream_auction_records,
    responses.stream_auction_day_completion,
    responses.stream_weather_upsert,
    responses.stream_graduation_counts,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ENTRY_POINTS}
