"""Tests for reports that SQL cannot fully verify: estimates, samples, encodings and nondeterministic results."""

import json
import math
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

from pyspark.sql import functions as F

from sluiceway.plans.actions import expected_sql as actions_sql
from sluiceway.plans.actions import (
    feed,
    live_panes,
    live_state,
    live_windows,
    selections,
    summaries,
)
from sluiceway.plans.chat import streams
from sluiceway.plans.edits import expected_sql as edits_sql
from sluiceway.plans.edits import history
from sluiceway.plans.exchange import expected_sql as exchange_sql
from sluiceway.plans.exchange import files, services
from sluiceway.plans.news import events
from sluiceway.plans.warehouse import cells, entities, tables
from sluiceway.plans.warehouse import expected_sql as warehouse_sql
from sluiceway.plans.words import expected_sql as words_sql
from sluiceway.plans.words import index
from sluiceway.session import default_settings
from sluiceway.streaming.replay import STEP_ROWS_SETTING
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    query_tables,
    collect_rows,
)
from tests.sources.test_tfrecord import masked_checksum


def select(data_dir, sql):
    return collect_rows(query_tables(data_dir, sql))


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def assert_quantiles(quantiles, values):
    """Assert that ``quantiles`` holds 101 (index, value) pairs, each within the rank error tolerance."""
    values, quantiles = sorted(values), sorted(quantiles)
    assert [i for i, _ in quantiles] == list(range(101))
    assert (quantiles[0][1], quantiles[-1][1]) == (values[0], values[-1])
    assert [value for _, value in quantiles] == sorted(value for _, value in quantiles)
    for i, value in quantiles:
        min_rank = bisect_left(values, value)
        max_rank = bisect_right(values, value) - 1
        tolerance = len(values) / 101 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= i * (len(values) - 1) / 100
            <= max_rank + tolerance
        )


def test_distinct_estimates_are_exact_below_sample_size(spark, data_dir):
    assert_matches_sql(
        summaries.approx_unique_users(spark, data_dir),
        data_dir,
        actions_sql.EXACT_DISTINCT_COUNTS,
    )


def test_streaming_distinct_estimates_are_exact_below_sample_size(spark, odd_dir):
    assert_matches_sql(
        live_windows.stream_approx_unique(spark, odd_dir),
        odd_dir,
        actions_sql.EXACT_HOURLY_USERS,
    )


def test_tone_quantiles(spark, data_dir):
    tones = select(
        data_dir,
        "SELECT actiongeo_countrycode, avg_tone FROM news_events WHERE isfinite(avg_tone)",
    )
    tones_by_scope = group_rows(
        (scope, tone)
        for code, tone in tones
        for scope in [("country", code), ("all", None)]
    )
    actual = group_rows(
        (row[:2], *row[2:])
        for row in collect_rows(events.approx_quantiles(spark, data_dir))
    )
    assert actual.keys() == tones_by_scope.keys()
    for scope, quantiles in actual.items():
        assert_quantiles(quantiles, [tone for (tone,) in tones_by_scope[scope]])


def test_key_quantiles(spark, data_dir):
    keys = [key for (key,) in select(data_dir, "SELECT row_key FROM cell_mutations")]
    assert_quantiles(collect_rows(cells.approx_key_quantiles(spark, data_dir)), keys)


def test_deduplication_keeps_one_input_row_per_action(spark, data_dir):
    deduplicated_df = selections.distinct_by_action(spark, data_dir)
    input_rows = select(
        data_dir, f"SELECT {', '.join(deduplicated_df.columns)} FROM game_actions"
    )
    assert set(collect_rows(deduplicated_df)) <= set(input_rows)
    assert_rows_equal(
        deduplicated_df.select("action_id"), {row[:1] for row in input_rows}
    )


def test_fixed_size_sample_is_uniform(spark, sample_dir):
    input_rows = select(sample_dir, "SELECT delivery_id, team, score FROM game_actions")
    sample = {
        slot: tuple(row)
        for slot, *row in collect_rows(selections.sample_fixed_size(spark, sample_dir))
    }
    assert sorted(sample) == list(range(1, 1_001))
    assert len(set(sample.values()) & set(input_rows)) == 1_000
    ids = sorted(row[0] for row in input_rows)
    decile_counts = Counter(
        bisect_left(ids, row[0]) * 10 // len(ids) for row in sample.values()
    )
    assert all(50 <= decile_counts[decile] <= 150 for decile in range(10))


def test_sample_per_team(spark, data_dir):
    actions_by_team = group_rows(
        select(data_dir, "SELECT team, delivery_id, score FROM game_actions")
    )
    samples_by_team = group_rows(
        collect_rows(selections.sample_per_key(spark, data_dir))
    )
    for team, actions in actions_by_team.items():
        size = min(10, len(actions))
        assert sorted(slot for slot, *_ in samples_by_team[team]) == list(
            range(1, size + 1)
        )
        assert (
            len(
                {tuple(row) for _, *row in samples_by_team[team]}
                & set(map(tuple, actions))
            )
            == size
        )


def test_random_groups_sample_sources_and_words_uniformly(spark, data_dir):
    documents = select(data_dir, "SELECT source FROM documents")
    sources = {source for (source,) in documents} - {None, "", "src0"}
    words = {word for word, *_ in select(data_dir, words_sql.WORD_COUNTS)} - {"the"}
    group_ids, *samples = zip(
        *collect_rows(index.random_group_assignment(spark, data_dir))
    )
    assert sorted(group_ids) == sorted(f"id{i}" for i in range(len(documents)))
    for counts, population in zip(map(Counter, samples), (sources, words)):
        expected_count = len(group_ids) / len(population)
        assert counts.keys() <= population
        assert all(
            abs(counts[value] - expected_count) <= 4 * math.sqrt(expected_count) + 3
            for value in population
        )


def test_bounded_read_stops_at_limit_or_end_of_input(spark, odd_dir):
    input_rows = set(
        select(odd_dir, "SELECT delivery_id, user_name, score FROM game_actions")
    )
    for limit in (100, 1_000):
        rows, size = collect_rows(feed.bounded_stream_read(spark, odd_dir, limit)), min(
            limit, len(input_rows)
        )
        assert sorted(row[0] for row in rows) == list(range(1, size + 1))
        assert len({row[1:] for row in rows} & input_rows) == size


def test_extracted_words_use_full_unicode_uppercase_mapping(spark, odd_dir):
    expected = [
        ("".join(chars).upper(),)
        for (body,) in select(odd_dir, "SELECT body FROM chat_posts")
        for is_letter, chars in groupby(
            body, lambda char: unicodedata.category(char).startswith("L")
        )
        if is_letter
    ]
    assert ("STRASSE",) in expected
    assert_rows_equal(streams.stream_word_extract(spark, odd_dir), expected)


def test_relay_publishes_each_post_once(spark, odd_dir):
    posts = select(odd_dir, "SELECT DISTINCT post_id, body FROM chat_posts")
    assert_rows_equal(
        streams.stream_uppercase_relay(spark, odd_dir),
        [(post_id, body.upper().encode()) for post_id, body in posts],
    )


def test_session_panes_converge_to_final_sessions_regardless_of_batch_size(
    spark, odd_dir
):
    panes_df = live_panes.stream_session_panes(spark, odd_dir)
    final_panes_df = panes_df.filter("is_last").withColumnRenamed(
        "total_rows", "actions"
    )
    sessions_df = final_panes_df.select(
        "user_name", "session_start", "session_end", "actions", "total_score"
    )
    assert_matches_sql(sessions_df, odd_dir, actions_sql.FINAL_SESSIONS)
    delta_totals_df = panes_df.groupBy("user_name").sum("pane_rows", "pane_score")
    assert_rows_equal(
        delta_totals_df,
        collect_rows(final_panes_df.groupBy("user_name").sum("actions", "total_score")),
    )
    assert_rows_equal(
        panes_df.select("timing").distinct(), [("EARLY",), ("ON_TIME",), ("LATE",)]
    )
    assert (
        panes_df.agg(F.sum(1 - F.col("supersedes"))).first()[0]
        == final_panes_df.count()
    )
    with default_settings(spark, {STEP_ROWS_SETTING: "150"}):
        assert_rows_equal(
            live_panes.stream_session_panes(spark, odd_dir), collect_rows(panes_df)
        )


def test_wall_clock_timers_flush_all_rows_after_input_stops(spark, odd_dir):
    flushed = collect_rows(live_state.wall_clock_timers(spark, odd_dir))
    assert_rows_equal(
        [row[:3] for row in flushed],
        select(odd_dir, "SELECT team, delivery_id, score FROM game_actions"),
    )
    for *_, buffered_at, due_at, flushed_at in flushed:
        assert timedelta(seconds=1) <= due_at - buffered_at < timedelta(seconds=1.5)
        assert due_at.microsecond % 500_000 == 0 and due_at <= flushed_at


def test_table_rows_export_as_json(spark, data_dir):
    exported_df = tables.table_row_export(spark, data_dir)
    assert_matches_sql(
        exported_df.drop("line"), data_dir, warehouse_sql.EXPORTED_MEMBERS
    )
    records = [
        json.loads(line, parse_constant=int)
        for (line,) in collect_rows(exported_df.select("line"))
    ]
    assert not any(None in record.values() for record in records)
    actual = [
        (record.get("age"), record.get("notes"), "phone_number" in record)
        for record in records
    ]
    assert_rows_equal(
        actual,
        select(
            data_dir,
            "SELECT age::VARCHAR, notes, phone_number IS NOT NULL FROM player_profiles",
        ),
    )


def test_text_entities(spark, data_dir):
    entities_df = entities.table_to_text_entities(spark, data_dir)
    assert {dtype for _, dtype in entities_df.dtypes} == {"string"}
    numeric_df = entities_df.withColumn("balance", F.col("balance").cast("double"))
    assert_matches_sql(
        numeric_df, data_dir, warehouse_sql.TEXT_ENTITIES_WITH_NUMERIC_BALANCE
    )


def test_edits_round_trip_through_json(spark, data_dir):
    df = history.json_parse_and_print(spark, data_dir)
    assert_matches_sql(df.drop("printed"), data_dir, edits_sql.TYPED_EDITS)
    for _, *fields, json_line in collect_rows(df):
        assert (
            "\n" not in json_line
            and [json.loads(json_line).get(name) for name in df.columns[1:-1]] == fields
        )


def test_text_shards_contain_header_footer_and_all_events(spark, data_dir):
    lines_df = files.sharded_text_export(spark, data_dir)
    assert_matches_sql(
        lines_df.filter("role = 'data'").select("line"),
        data_dir,
        exchange_sql.EVENT_LINES,
    )
    header_and_footer = [("header", "event_id,country,actor"), ("footer", "end")]
    expected = [
        (f"events-0000{shard}-of-00008.csv.gz", *line)
        for shard in range(8)
        for line in header_and_footer
    ]
    assert_rows_equal(lines_df.filter("role <> 'data'"), expected)


def test_tfrecords_round_trip_with_checksums(spark, data_dir):
    records = [
        body.encode() for (body,) in select(data_dir, "SELECT body FROM chat_posts")
    ]
    expected = [(record, len(record), masked_checksum(record)) for record in records]
    assert_rows_equal(files.tfrecord_export_import(spark, data_dir), expected)


def test_payloads_match_protobuf_and_avro_wire_formats(spark, data_dir):
    def encode_varint(number):
        groups = [
            number >> shift & 0x7F for shift in range(0, max(number.bit_length(), 1), 7)
        ]
        return bytes([0x80 | group for group in groups[:-1]] + groups[-1:])

    def encode_zigzag(number):
        return encode_varint(2 * number if number >= 0 else -2 * number - 1)

    def encode_payloads(action_id, user, score):
        name = (user or "").encode()
        proto_name = b"" if user is None else b"\x12" + encode_varint(len(name)) + name
        proto_score = b"" if score is None else b"\x18" + encode_varint(score % 2**64)
        avro_name = (
            b"\x00" if user is None else b"\x02" + encode_zigzag(len(name)) + name
        )
        avro_score = b"\x00" if score is None else b"\x02" + encode_zigzag(score)
        return (
            b"\x08" + encode_varint(action_id) + proto_name + proto_score,
            encode_zigzag(action_id) + avro_name + avro_score,
        )

    actions = select(
        data_dir, "SELECT delivery_id, action_id, user_name, score FROM game_actions"
    )
    expected = [
        (delivery_id, *encode_payloads(*values), *values)
        for delivery_id, *values in actions
    ]
    assert_rows_equal(services.typed_payloads(spark, data_dir), expected)


def test_first_micro_batch_keeps_pre_epoch_windows(spark, tmp_path):
    time_exprs = (
        "timestamp_seconds(-86400) AS event_time",
        "timestamp_seconds(0) AS arrival_time",
    )
    action_df = spark.range(1).selectExpr(
        "id AS delivery_id", "'red' AS team", "3 AS score", *time_exprs
    )
    action_df.write.parquet(f"{tmp_path}/game_actions.parquet")
    windows_df = live_windows.stream_watermark_windows(spark, str(tmp_path))
    assert_rows_equal(
        windows_df.selectExpr("unix_seconds(window_start)"),
        [(-86400 - 900 * i,) for i in range(4)],
    )


def test_tf_idf_reads_each_document_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents_df = spark.createDataFrame(
        [(1, "a b"), (2, "a"), (3, "!")], "id long, text string"
    )
    assert (
        index.compute_tf_idf(
            documents_df.mapInArrow(count_rows, documents_df.schema), "id", "text"
        ).count()
        == 3
    )
    assert rows_read.value == 3
