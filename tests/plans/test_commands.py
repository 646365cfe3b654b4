"""Whole jobs, run through the command line from their sources to their sinks."""

import gzip
import json
import sqlite3
from contextlib import closing

import pytest

from sluiceway import cli
from sluiceway.operators.assertions import ContentsMismatchError
from sluiceway.plans.actions import expected_sql as actions_sql
from sluiceway.plans.traffic import expected_sql as traffic_sql
from sluiceway.plans.warehouse import expected_sql as warehouse_sql
from sluiceway.plans.weather import expected_sql as weather_sql
from sluiceway.plans.words import expected_sql as words_sql
from sluiceway.sources.entities import EntityStore
from sluiceway.sources.tables import TableNotEmptyError, load, read_table
from sluiceway.streaming.topics import END_OF_STREAM, create_heartbeat, publish
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    query_tables,
    collect_rows,
)


class Workspace:
    """Runs commands in which ``@name`` is a path in a temporary folder and ``%name`` an odd table."""

    def __init__(self, spark, folder, odd_dir, capsys):
        self.spark = spark
        self.folder = folder
        self.odd_dir = odd_dir
        self.capsys = capsys

    def run(self, command, *more):
        places = {"@": f"{self.folder}/{{}}", "%": f"{self.odd_dir}/{{}}.parquet"}
        words = [
            places[word[0]].format(word[1:]) if word[0] in places else word
            for word in command.split()
        ]
        cli.main([*words, *more])
        return json.loads(self.capsys.readouterr().out.splitlines()[-1])

    def write(self, name, *lines):
        (self.folder / name).parent.mkdir(exist_ok=True)
        (self.folder / name).write_text("".join(f"{line}\n" for line in lines))

    def export(self, name, sql):
        self.write(name, *query_tables(self.odd_dir, sql).column(0).to_pylist())

    def topic(self, name, table):
        publish(load(self.spark, self.odd_dir, table), f"{self.folder}/{name}")
        publish(create_heartbeat(self.spark, END_OF_STREAM), f"{self.folder}/{name}")

    def names(self, prefix):
        return sorted(file.name for file in self.folder.glob(f"{prefix}*"))

    def lines(self, prefix):
        return sorted(
            line
            for name in self.names(prefix)
            for line in (self.folder / name).read_text().splitlines()
        )

    def table(self, name):
        return read_table(self.spark, f"{self.folder}/{name}")

    def store(self, kind):
        return EntityStore(self.spark, f"{self.folder}/store", "main", kind).query()

    def count(self, sql):
        return query_tables(self.odd_dir, sql).num_rows


@pytest.fixture
def work(spark, tmp_path, odd_dir, capsys):
    return Workspace(spark, tmp_path, odd_dir, capsys)


@pytest.fixture
def greetings(work):
    work.write("in/a.txt", "hi there", "hi", "hi sue bob")
    work.write("in/b.txt", "hi sue", "", "bob hi", "hi")
    work.write("in/c.log", "ignored")


@pytest.mark.parametrize("command", cli.get_jobs())
def test_required_arguments_are_checked(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "the following arguments are required" in capsys.readouterr().err


def test_word_count(work, greetings):
    assert work.run("word-count --source @in/*.txt --output @counts") == {
        "blank_lines": 1
    }
    assert work.lines("counts") == ["bob: 2", "hi: 6", "sue: 2", "there: 1"]


def test_filtered_word_count_checks_expected_counts(work, greetings):
    command = "filtered-word-count --source @in/*.txt --pattern h.|the --output @kept --expected @expected"
    work.write("expected", "hi: 5")
    with pytest.raises(ContentsMismatchError):
        work.run(command)
    work.write("expected", "hi: 6")
    assert work.run(command) == {"matched_words": 1, "unmatched_words": 3}


def test_word_length_split(work, greetings):
    work.run("word-length-split --source @in/*.txt --output @out")
    assert (work.lines("out-chars"), work.lines("out-words")) == (["34"], ["there: 1"])
    assert work.lines("out-short-words") == ["bob: 2", "hi: 6", "sue: 2"]


def test_distinct_lines_of_their_own_output_are_the_same(work, greetings):
    work.run("distinct-lines --source @in/*.txt --output @once --counts-output @counts")
    work.run("distinct-lines --source @once* --output @twice")
    assert (
        work.lines("once")
        == work.lines("twice")
        == ["", "bob hi", "hi", "hi sue", "hi sue bob", "hi there"]
    )
    assert "hi: 2" in work.lines("counts")


def test_entity_word_count_reads_only_its_own_ancestor(work, greetings):
    work.run("entity-word-count --source @in/*.txt --store @store --output @first")
    work.run(
        "entity-word-count --source @in/*.log --store @store --output @other --ancestor rooted"
    )
    report = work.run("entity-word-count --read-only --store @store --output @again")
    assert (
        work.lines("again")
        == work.lines("first")
        == ["bob: 2", "hi: 6", "sue: 2", "there: 1"]
    )
    assert (
        report["empty_lines"],
        report["total_words"],
        report["word_length_max"],
    ) == (1, 11, 5)


def test_tf_idf_over_a_folder_of_documents(work):
    for name, text in {"x": "a b c d", "y": "a b c", "z": "a m n"}.items():
        work.write(f"docs/{name}", text)
    work.run("tf-idf --source @docs --output @scores")
    scores = {
        (word, path[-1]): float(score)
        for word, path, score in (n.split(",") for n in work.lines("scores"))
    }
    assert scores["a", "z"] == 0 and scores["d", "x"] == pytest.approx(0.274653072)
    assert all(name.endswith(".csv") for name in work.names("scores"))


def test_autocomplete(work):
    work.write("posts", "#apple #apple #apricot", "#ape #bee")
    work.run("autocomplete-words --source @posts --output @words --candidates 2")
    assert "ap: apple=2 apricot=1" in work.lines("words")
    for _ in range(2):
        work.run(
            "autocomplete-hashtags --source @posts --output @tags --candidates 2 --store @store"
        )
    assert ("a", [("apple", 2), ("apricot", 1)]) in collect_rows(work.table("tags"))
    assert_rows_equal(
        work.store("autocomplete").select("key_name", "properties.candidates"),
        collect_rows(work.table("tags")),
    )


def test_random_groups(work):
    work.run(
        "random-group-assignment --source %documents --output @groups --groups 40 --excluded-source src1"
    )
    assert len(work.lines("groups")) == 40 and not any(
        ",src1," in line for line in work.lines("groups")
    )


def test_windowed_word_count_names_files_by_window(work):
    work.run(
        "windowed-word-count --source %chat_posts --output @words --window-minutes 60 --shards 2"
    )
    assert "words-20240310T070000-20240310T080000-00001-of-00002" in work.names("words")
    posts = work.count(
        "FROM chat_posts WHERE body LIKE 'extra%' AND hour(event_time) = 7"
    )
    assert f"unremarkable: {posts}" in work.lines("words-20240310T070000")


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        (
            "monthly-tornado-count --source %weather_days",
            weather_sql.TORNADOES_PER_MONTH,
        ),
        (
            "monthly-max-temperature --source %weather_days",
            weather_sql.MAX_TEMP_PER_MONTH,
        ),
        (
            "below-global-mean --source %weather_days --month 7",
            weather_sql.COLD_JULY_DAYS,
        ),
        ("sources-per-long-word --source %documents", words_sql.SOURCES_PER_LONG_WORD),
    ],
    ids=lambda text: text.split()[0],
)
def test_a_second_run_replaces_the_result_table(work, command, sql):
    for _ in range(2):
        work.run(f"{command} --output @result")
    assert_matches_sql(work.table("result"), work.odd_dir, sql)


def test_game_scores_from_log_files(work):
    work.write(
        "log",
        "ann,red,3,1710054000000",
        " ann , red , +4 ,1710057600000,x",
        "bo,red,x,1",
        "bo,blue,9,1000",
    )
    assert work.run("user-score --source @log --output @users") == {"rejected_lines": 1}
    assert work.lines("users") == [
        "total_score: 7, user_name: ann",
        "total_score: 9, user_name: bo",
    ]
    assert work.run(
        "hourly-team-score --source @log --output @teams --stop-minute 2024-03-10-00-00"
    )["rejected_lines"]
    assert work.lines("teams-20240310T070000") == [
        "window_label: 2024-03-09 23:00:00.000, total_score: 3, team: red"
    ]
    assert [name[-14:] for name in work.names("teams")] == [
        f"0000{shard}-of-00003" for shard in range(3)
    ]


def test_traffic_jobs_read_raw_files_and_refuse_a_filled_target(work):
    work.export("sensors", "SELECT line FROM traffic_lines ORDER BY line_id")
    work.export(
        "routes", "SELECT line FROM feed_lines WHERE feed = 'routes' ORDER BY line_id"
    )
    work.run("max-lane-flow --source @sensors --output @lanes")
    work.run("route-slowdown --source @sensors --routes @routes --output @speeds")
    with pytest.raises(TableNotEmptyError):
        work.run("max-lane-flow --source @sensors --output @lanes")
    assert_matches_sql(work.table("lanes"), work.odd_dir, traffic_sql.BUSIEST_LANES)
    assert_matches_sql(work.table("speeds"), work.odd_dir, traffic_sql.ROUTE_SPEEDS)


def test_edit_history_jobs(work):
    edits = [
        ("u1", 0),
        ("u1", 1),
        ("u1", 2),
        ("u2", 0),
        ("u2", 1),
        ("u2", 3601),
        ("u2", 3602),
        ("u3", 35 * 86400),
    ]
    work.write(
        "edits",
        "cut",
        *(
            json.dumps({"contributor_username": user, "timestamp": at})
            for user, at in edits
        ),
    )
    work.run("top-edit-session-per-month --source @edits --output @monthly")
    january = "u1 : [1970-01-01T00:00:00.000Z..1970-01-01T01:00:02.000Z) : 3 : 1970-01-01T00:00:00.000Z"
    assert work.names("monthly") == ["monthly"] and work.lines("monthly")[0] == january
    work.run("top-edit-sessions-30-days --source @edits --output @periods")
    assert len(work.lines("periods")) == 4
    assert work.run(
        "json-parse-and-print --source @edits --output @typed --rejects @bad"
    ) == {"rejected_rows": 1}
    assert work.lines("typed")[-1] == '{"contributor_username":"u3"}'


def test_feed_jobs(work):
    # The contact details are made up for the test.
    work.write("emails", "Ann\tb@example.test", "Ann\t\ta@example.test")
    work.write("phones", 'B"o\t555-0100')
    work.write("homes", "Ann\tfirst street", "Ann\tsecond street")
    report = work.run(
        "merge-contacts --emails @emails --phones @phones --addresses @homes --output @merged"
    )
    assert report == {"no_email": 1, "no_phone": 1, "no_address": 1}
    assert (
        work.lines("merged")[0]
        == '"Ann"\t"b@example.test,a@example.test"\t""\t"first street"'
    )
    work.write("matches", '{"host": ["A\\"", 2], "guest": ["B", 1]}')
    work.run("match-points --source @matches --output @league")
    assert list(map(json.loads, work.lines("league"))) == [['A"', 3], ["B", 0]]


def test_events_without_a_single_country_name_are_quarantined(work):
    work.run(
        "event-country-lines --events %news_events --countries %country_codes --output @lines --rejects @bad"
    )
    reasons = work.table("bad").select("actiongeo_countrycode", "reason").distinct()
    unlisted = [(code, "unlisted") for code in (None, "aa", "ZZ")]
    assert_rows_equal(reasons, [*unlisted, ("BB", "ambiguous"), ("DD", "ambiguous")])


def test_table_jobs(work):
    work.run("copy-table --source %player_profiles --output @copy")
    with pytest.raises(TableNotEmptyError):
        work.run("copy-table --source %player_profiles --output @copy")
    work.run("assert-contents --expected %player_profiles --actual @copy")
    tables = json.dumps({"copy": f"{work.folder}/copy"})
    query = "SELECT * FROM {copy} WHERE tier = :tier"
    command = (
        'query-to-table --output @copy --write truncate --parameters {"tier":"pro"}'
    )
    work.run(command, "--tables", tables, "--sql", query)
    work.run(
        "assert-contents --expected %player_profiles --actual @copy --within tier='pro'"
    )
    with pytest.raises(ContentsMismatchError):
        work.run("assert-contents --expected %player_profiles --actual @copy")
    work.run("dynamic-destinations --source %player_profiles --table-prefix @")
    assert (
        "balance" in work.table("profiles_pro").columns
        and "balance" not in work.table("profiles_free").columns
    )


def test_every_json_line_is_either_loaded_or_handed_back(work):
    work.export("lines", "SELECT line FROM profile_lines")
    for command in (
        "nested-table-load --rejects @bad",
        "failed-inserts --refused @bad",
    ):
        rejected = work.run(f"{command} --source @lines --output @{command[:6]}")[
            "rejected_rows"
        ]
        assert rejected == work.table("bad").count()
        assert rejected + work.table(command[:6]).count() == work.count(
            "FROM profile_lines"
        )


def test_entity_jobs_can_be_repeated(work):
    place = "--store @store --namespace main --kind profile"
    keyed = f"{place} --key customer_identifier --rejects @bad"
    work.write(
        "changes",
        '{"customer_identifier": "new", "age": "7"}',
        '{"customer_identifier": "gone"}',
        "{}",
    )
    work.write(
        "renames",
        '{"customer_identifier": "C1", "tier": "gold"}',
        '{"customer_identifier": ""}',
    )
    work.write("keys", "gone", "never there")
    outcomes = []
    for _ in range(2):
        assert work.run(
            f"table-to-entities --source %player_profiles --version updated_at {keyed}"
        )["rejected_rows"]
        assert work.run(
            f"json-to-entities --source @changes --schema-table %player_profiles {keyed}"
        )["rejected_rows"]
        assert work.run(
            f"entity-upsert --source @renames {keyed} --properties tier"
        ) == {"rejected_rows": 1}
        work.run(
            f"entity-delete {place} --keys @keys --where isnotnull(properties.user_name)"
        )
        outcomes.append(
            collect_rows(
                work.store("profile").select(
                    "key_name", "properties.tier", "properties.age"
                )
            )
        )
    assert outcomes[0] == outcomes[1] == [("C1", "gold", None), ("new", None, 7)]


def test_cell_jobs(work):
    assert work.run(
        "apply-mutations --source %cell_mutations --output @cells --rejects @bad"
    )["rejected_rows"]
    assert_rows_equal(
        work.table("bad").select("reason").distinct(),
        [("invalid_group",), ("invalid_mutation",)],
    )
    work.run(
        "key-range-scan --source @cells --output @scan --start dune# --stop marsh# --where column_family='stats'"
    )
    scanned = work.table("scan").drop("column_family", "versions")
    assert_matches_sql(scanned, work.odd_dir, warehouse_sql.LATEST_STATS_IN_RANGE)


def test_avro_and_xml_exports_load_back(work):
    work.run(
        'avro-export --source %country_codes --output @avro --metadata {"owner":"test"}'
    )
    work.run("avro-import --source @avro --output @from_avro")
    work.run("xml-export --source @from_avro --output @xml --root all --record one")
    schema = "fipscc string, humanname string"
    work.run(
        "xml-import --source @xml --output @from_xml --root all --record one --schema",
        schema,
    )
    work.run("assert-contents --expected %country_codes --actual @from_xml")


def test_byte_oriented_imports(work):
    work.write("pairs", "a\tb")
    work.run("chunked-file-store --source @pairs --output @chunks --chunk-bytes 3")
    work.run(
        "tfrecord-export --source @chunks --column data --output @records --shards 2 --compression gzip"
    )
    work.run("tfrecord-import --source @records --output @back")
    assert_rows_equal(work.table("back").select("record"), [(b"a\tb",), (b"\n",)])
    options = "--key-type string --value-type string --key upper(key) --input-format"
    text_pairs = "org.apache.hadoop.mapreduce.lib.input.KeyValueTextInputFormat"
    work.run(
        f"keyed-file-import --source @pairs --output @keyed {options} {text_pairs}"
    )
    assert_rows_equal(work.table("keyed"), [("A", "b")])


def test_text_export_and_ingest(work):
    options = (
        "--shards 2 --template _SS --header top --footer bottom --compression gzip"
    )
    assert work.run(
        f"text-export --source %country_codes --output @out/codes {options}"
    ) == {"files": 2}
    assert gzip.decompress((work.folder / "out/codes_01.csv.gz").read_bytes()).endswith(
        b"\nbottom\n"
    )
    assert work.run("text-ingest --source @out/* --output @back")["files"] == 2
    assert work.table("back").count() == work.count("FROM country_codes") + 2


def test_database_jobs(work, spark):
    connection = json.dumps({"database": f"{work.folder}/codes.db", "timeout": 60})
    with closing(sqlite3.connect(**json.loads(connection))) as setup:
        setup.execute("CREATE TABLE codes (code TEXT, name TEXT)")
    statement = "INSERT INTO codes VALUES (?, upper(?))"
    database = "--module", "sqlite3", "--connection", connection
    work.run(
        "database-export --source %country_codes", *database, "--statement", statement
    )
    spark.createDataFrame([("AA",), ("' OR ''='",)], "code string").write.parquet(
        f"{work.folder}/wanted"
    )
    query = (
        "--query",
        "SELECT name FROM codes WHERE code = ?",
        "--schema",
        "name string",
    )
    work.run("database-import --parameters @wanted --output @found", *database, *query)
    assert_rows_equal(work.table("found"), [("LOPEIA",)])


def test_connector_jobs(work):
    store = json.dumps({"format": "json", "path": f"{work.folder}/documents"})
    work.write(
        "lines",
        '{"customer_identifier": "C1", "tier": "pro"}',
        '{"customer_identifier": "C2"}',
        "{}",
    )
    assert work.run(
        "document-export --source @lines --rejects @bad --target", store
    ) == {"rejected_rows": 1}
    schema = "customer_identifier string, tier string"
    work.run(
        "connector-import --output @found --where tier='pro' --source",
        store,
        "--schema",
        schema,
    )
    assert_rows_equal(work.table("found"), [("C1", "pro")])


def test_word_extract_resumes_with_new_files_only(work):
    for name, text in {"one": "straße 1", "two": "b b"}.items():
        work.write(f"in/{name}", text)
        work.run(
            "stream-word-extract --source @in --output @words --checkpoint @checkpoint"
        )
    assert_rows_equal(work.table("words"), [("STRASSE",), ("B",), ("B",)])


def test_flow_policies_share_one_table(work):
    work.topic("lines", "traffic_lines")
    work.run(
        "total-flow --source @lines --output @panes --checkpoint @first --policies on_time"
    )
    others = "late_panes speculative sequential"
    work.run(
        f"total-flow --source @lines --output @panes --checkpoint @rest --policies {others}"
    )
    work.run("total-flow --source @lines --output @together --checkpoint @all")
    work.run("assert-contents --expected @panes --actual @together")
    sequential = (
        work.table("panes")
        .filter("policy = 'sequential'")
        .drop("policy", "is_first", "is_last")
    )
    assert_matches_sql(sequential, work.odd_dir, traffic_sql.SEQUENTIAL_FLOWS)


def test_a_live_view_by_name(work):
    work.topic("actions", "game_actions")
    command = (
        "live-view --source @actions --output @alerts --checkpoint @checkpoint --view"
    )
    with pytest.raises(ValueError, match="unknown view"):
        work.run(command, "nonsense")
    assert work.run(command, "idle-alerts")["state_rows"] == 0
    assert_matches_sql(work.table("alerts"), work.odd_dir, actions_sql.IDLE_ALERTS)


def test_stream_insert_sets_refused_rows_aside(work):
    work.run(
        "stream-table-insert --source %game_actions --output @good --refused @bad --checkpoint @checkpoint"
    )
    assert work.table("bad").count() == work.count(
        "FROM game_actions WHERE user_name || score || event_time IS NULL"
    )
    assert work.table("good").count() + work.table("bad").count() == work.count(
        "FROM game_actions"
    )
