"""Compare each report that can be expressed in SQL against its reference query."""

import pytest

from sluiceway.plans.actions import players, selections, summaries, windows
from sluiceway.plans.actions import expected_sql as actions_sql
from sluiceway.plans.chat import hashtags, posts
from sluiceway.plans.chat import expected_sql as chat_sql
from sluiceway.plans.edits import history
from sluiceway.plans.edits import expected_sql as edits_sql
from sluiceway.plans.exchange import external, files, services
from sluiceway.plans.exchange import expected_sql as exchange_sql
from sluiceway.plans.feeds import contacts, league
from sluiceway.plans.feeds import expected_sql as feeds_sql
from sluiceway.plans.game import scores
from sluiceway.plans.game import expected_sql as game_sql
from sluiceway.plans.news import countries
from sluiceway.plans.news import events as news_events
from sluiceway.plans.news import expected_sql as news_sql
from sluiceway.plans.traffic import roads
from sluiceway.plans.traffic import expected_sql as traffic_sql
from sluiceway.plans.warehouse import cells, entities, tables
from sluiceway.plans.warehouse import expected_sql as warehouse_sql
from sluiceway.plans.weather import reports
from sluiceway.plans.weather import expected_sql as weather_sql
from sluiceway.plans.words import autocomplete, counts, index
from sluiceway.plans.words import expected_sql as words_sql
from tests.comparison import assert_matches_sql

BATCH_REPORTS = {
    counts.word_count: words_sql.WORD_COUNTS,
    counts.filtered_word_count: words_sql.MATCHING_WORD_COUNTS,
    counts.word_length_split: words_sql.TOTALS_BY_WORD_LENGTH,
    counts.distinct_lines: words_sql.LINE_COUNTS,
    counts.entity_word_count: words_sql.ASCII_WORD_COUNTS,
    index.tf_idf: words_sql.TF_IDF,
    index.sources_per_long_word: words_sql.SOURCES_PER_LONG_WORD,
    index.range_split_work: words_sql.WORDS_PER_RANGE,
    autocomplete.autocomplete_words: words_sql.TOP_WORDS_PER_PREFIX,
    posts.windowed_word_count: chat_sql.WORD_COUNTS_PER_WINDOW,
    posts.regex_find_mentions: chat_sql.FIRST_MENTIONS,
    posts.regex_replace_and_split: chat_sql.REWRITTEN_POSTS,
    posts.user_function_rows: chat_sql.CHECKSUMMED_PIECES,
    hashtags.autocomplete_hashtags: chat_sql.TOP_TAGS_PER_PREFIX,
    scores.user_score: game_sql.USER_TOTALS,
    scores.hourly_team_score: game_sql.HOURLY_TEAM_TOTALS,
    summaries.global_score_summary: actions_sql.SCORE_SUMMARIES,
    summaries.team_score_stats: actions_sql.TEAM_SCORE_STATISTICS,
    summaries.latest_per_user: actions_sql.LATEST_ACTIONS,
    summaries.group_scores_by_user: actions_sql.HOURLY_SCORE_LISTS,
    summaries.job_metrics: actions_sql.ACTION_METRICS,
    summaries.assert_contents: actions_sql.DELIVERY_DIFFERENCES,
    selections.top_per_key: actions_sql.EXTREME_SCORES_PER_TEAM,
    selections.sort_values_per_team: actions_sql.POSITIONS_IN_TEAM,
    selections.group_into_batches: actions_sql.DELIVERY_BATCHES,
    selections.sample_by_key_hash: actions_sql.ACTIONS_OF_SAMPLED_USERS,
    selections.partition_by_score: actions_sql.SCORE_BANDS,
    selections.suspicious_actions: actions_sql.SUSPICIOUS_ACTIONS,
    selections.restamp_events: actions_sql.RESTAMPED_ACTIONS,
    players.actions_with_profiles: actions_sql.ACTIONS_WITH_PROFILES,
    players.posts_and_profiles: actions_sql.POSTS_AND_PROFILES,
    players.children_of_active_players: actions_sql.CHILDREN_OF_ACTIVE_PLAYERS,
    players.union_activity: actions_sql.ALL_ACTIVITY,
    players.totals_with_only_profile: actions_sql.TOTALS_WITH_UNIQUE_PROFILE,
    players.players_without_profile: actions_sql.PLAYERS_WITHOUT_PROFILE,
    players.name_quartiles_per_team: actions_sql.NAME_QUARTILES,
    windows.offset_windows: actions_sql.TOTALS_IN_OFFSET_WINDOWS,
    windows.session_windows: actions_sql.SESSIONS,
    windows.custom_windows_merged: actions_sql.BOOSTED_SPANS,
    windows.windowed_side_input: actions_sql.TEAM_AND_GAME_SCORES,
    roads.max_lane_flow: traffic_sql.BUSIEST_LANES,
    roads.route_slowdown: traffic_sql.ROUTE_SPEEDS,
    tables.copy_table: warehouse_sql.ALL_PROFILES,
    tables.nested_table_load: warehouse_sql.VALID_PEOPLE,
    tables.failed_inserts: warehouse_sql.REJECTED_LINES,
    tables.query_to_table: warehouse_sql.EVENT_COUNTS_BY_THRESHOLD,
    tables.catalog_partition_load: warehouse_sql.EVENTS_IN_SELECTED_MONTHS,
    tables.dynamic_destinations: warehouse_sql.PROFILES_BY_TIER_TABLE,
    entities.table_to_entities: warehouse_sql.TYPED_ENTITIES,
    entities.json_to_entities: warehouse_sql.ENTITIES_FROM_JSON,
    entities.entity_upsert: warehouse_sql.MERGED_ENTITIES,
    entities.entity_delete: warehouse_sql.REMAINING_ENTITIES,
    cells.apply_mutations: warehouse_sql.LIVE_CELLS,
    cells.key_range_scan: warehouse_sql.LATEST_STATS_IN_RANGE,
    files.avro_export_import: exchange_sql.PROFILES_IN_NEWER_SCHEMA,
    files.xml_export_import: exchange_sql.XML_SAFE_EVENTS,
    files.chunked_file_store: exchange_sql.NUMBERED_LINES,
    files.custom_format_export_import: exchange_sql.POST_CONTENTS,
    services.database_export_import: exchange_sql.MENTIONED_EVENTS,
    external.wide_column_store_io: exchange_sql.MAPPED_PLAYERS,
    external.document_store_io: exchange_sql.PAYING_CUSTOMERS,
    countries.event_country_lines: news_sql.EVENT_LINES,
    countries.events_with_country_names: news_sql.EVENTS_WITH_COUNTRY_NAMES,
    countries.side_multimap_lookup: news_sql.EVENTS_WITH_NAME_LISTS,
    countries.side_list_match: news_sql.COUNTRIES_IN_ACTOR_NAMES,
    countries.lookup_as_list_and_map: news_sql.COUNTRY_LOOKUPS,
    news_events.top_globally: news_sql.EXTREME_EVENTS,
    news_events.calendar_windows: news_sql.CALENDAR_TOTALS,
    news_events.regex_match_urls: news_sql.LINK_PARTS,
    reports.monthly_tornado_count: weather_sql.TORNADOES_PER_MONTH,
    reports.monthly_max_temperature: weather_sql.MAX_TEMP_PER_MONTH,
    reports.below_global_mean: weather_sql.COLD_JULY_DAYS,
    reports.custom_combiner_with_context: weather_sql.WIND_DEVIATION_FROM_GLOBAL_MEAN,
    history.top_edit_session_per_month: edits_sql.LONGEST_SESSION_PER_MONTH,
    history.top_edit_sessions_30_days: edits_sql.LONGEST_SESSIONS_PER_30_DAYS,
    contacts.merge_contacts: feeds_sql.MERGED_CONTACTS,
    league.match_points: feeds_sql.LEAGUE_TABLE,
}


@pytest.mark.parametrize("report", BATCH_REPORTS)
def test_batch_report_matches_sql(spark, data_dir, odd_dir, report):
    compared_rows = assert_matches_sql(
        report(spark, data_dir), data_dir, BATCH_REPORTS[report]
    )
    assert compared_rows or data_dir != odd_dir
