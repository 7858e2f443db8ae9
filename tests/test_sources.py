"""Tests for data stores, sinks and shared storage."""

import csv
import json
import uuid

import pytest
from pyspark.sql import functions as F

from sensorloom.operators.correlation import correlation_matrix
from sensorloom.operators.ordering import last_per_key
from sensorloom.sources.connect import open_store, read_source
from sensorloom.sources.exports import export_correlations, export_csv
from sensorloom.sources.naming import sanitize_columns
from sensorloom.sources.requests import parse_requests, build_scoring_rows
from sensorloom.sources.store import run_sql
from sensorloom.sources.versioned import VersionedTable
from sensorloom.storage import Files, materialize, new_folder_path
from tests.support import assert_rows, collect_sorted_rows, table

SCHEMA = "id long, `PM2.5` double, name string"
ROWS = [
    (2**62 + 1, 1.5, ' a, "b" '),
    (1, None, "Ünï 🌫"),
    (1, None, "Ünï 🌫"),
    (None, 3.0, None),
]


@pytest.fixture
def database(spark):
    """Return an in-memory Derby store embedded in the Spark JVM. It opens no network port."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return open_store(
        spark,
        {
            "type": "derby",
            "database": f"memory:{uuid.uuid4().hex}",
            "partition_column": "id",
        },
    )


@pytest.mark.parametrize(
    "kind", ["parquet", "orc", "json", "csv", "versioned", "catalog"]
)
def test_stores_append_list_read_and_query(spark, tmp_path, kind):
    store = open_store(
        spark,
        {"type": kind} if kind == "catalog" else {"type": kind, "path": str(tmp_path)},
    )
    store.append(table(SCHEMA, ROWS[:2]), "readings")
    store.append(table(SCHEMA, ROWS[2:]), "readings")
    assert store.tables() == ["readings"]
    assert_rows(store.read("readings").select("id", "`PM2.5`", "name"), ROWS)
    assert_rows(store.query("SELECT count(*), sum(`PM2.5`) FROM Readings"), [(4, 4.5)])
    assert ("PM2.5", "regression", 4) in collect_sorted_rows(
        store.inventory(), "column_name", "implied_task", "row_count"
    )
    with pytest.raises(ValueError, match="Unknown tables: nothing"):
        store.inventory(["nothing"])


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ({"query": "SELECT 1"}, "source is missing"),
        (
            {"store": {"type": "parquet", "path": "/data"}, "query": " "},
            "query is missing",
        ),
        ({"store": {"type": "abacus"}, "query": "SELECT 1"}, "Unknown store type"),
        ({"store": {"type": "mysql"}, "query": "SELECT 1"}, "database is missing"),
        ({"store": {"type": "csv"}, "table": "t"}, "Invalid settings"),
    ],
)
def test_incomplete_sources_are_rejected(spark, source, message):
    with pytest.raises(ValueError, match=message):
        read_source(spark, **source)


def test_run_sql_leaves_session_temp_views_unchanged(spark):
    spark.range(3).createOrReplaceTempView("mine")
    tables = {"mine": spark.range(9), "other": spark.range(5)}
    result_df = run_sql(
        spark, "SELECT count(*) FROM mine JOIN other USING (id)", tables
    )
    assert (
        result_df.first()[0],
        spark.table("mine").count(),
        spark.catalog.tableExists("other"),
    ) == (5, 3, False)
    spark.catalog.dropTempView("mine")


def test_jdbc_store_pushes_down_queries_and_preserves_nulls_duplicates_and_bigints(
    database,
):
    database.append(table(SCHEMA, ROWS[:1]), "readings")
    database.append(table(SCHEMA, ROWS[1:]), "readings")
    assert (
        database.tables() == ["readings"]
        and database.read("readings").rdd.getNumPartitions() == 8
    )
    assert_rows(database.read("readings"), ROWS)
    assert_rows(
        database.query('SELECT "id" FROM "readings" WHERE "PM2.5" IS NULL;'),
        [(1,), (1,)],
    )
    assert database.query('SELECT "id" FROM "readings" WHERE 1 = 0').count() == 0
    assert_rows(
        database.query('SELECT COUNT(*) AS n FROM "readings" WHERE "name" IS NULL'),
        [(1,)],
    )
    assert collect_sorted_rows(database.inventory(), "column_name", "row_count") == [
        ("PM2.5", 4),
        ("id", 4),
        ("name", 4),
    ]
    with pytest.raises(ValueError, match="table name is missing"):
        database.append(table(SCHEMA, ROWS), "")


@pytest.mark.parametrize("kind", ["parquet", "versioned", "catalog", "derby"])
def test_replace_supports_self_overwrite_and_empty_input(
    spark, database, tmp_path, kind
):
    spark.sql("CREATE DATABASE IF NOT EXISTS replacing")
    settings = (
        {"type": kind, "database": "replacing"}
        if kind == "catalog"
        else {"type": kind, "path": str(tmp_path)}
    )
    store = database if kind == "derby" else open_store(spark, settings)
    store.replace(table(SCHEMA, ROWS), "readings")
    store.replace(
        store.read("readings").filter("id = 1").selectExpr("id + 1 AS next"), "readings"
    )
    store.append(table("next long", [(7,)]), "readings")
    assert collect_sorted_rows(store.read("readings")) == [
        (2,),
        (2,),
        (7,),
    ] and store.tables() == ["readings"]
    store.replace(table("other int", []), "readings")
    assert (
        store.read("readings").columns == ["other"] and store.read("readings").isEmpty()
    )


@pytest.mark.parametrize("kind", ["parquet", "derby"])
def test_append_once_completes_partial_write_without_duplicates(
    spark, database, tmp_path, monkeypatch, kind
):
    store = (
        database
        if kind == "derby"
        else open_store(spark, {"type": kind, "path": str(tmp_path)})
    )
    target_cls, method_name, fail_on = (
        (type(store), "_execute", "BETWEEN 0 ")
        if kind == "derby"
        else (Files, "move", "part-00002")
    )
    original_method = getattr(target_cls, method_name)
    df = spark.range(40, numPartitions=4)

    def inject_failure(self, *args) -> None:
        if fail_on in args[0]:
            raise RuntimeError("power cut")
        original_method(self, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(target_cls, method_name, inject_failure)
        store.append_once(df, "readings", "run")
    assert 0 < store.read("readings").count() < 40
    assert [store.append_once(df, "readings", "run") for _ in range(2)] == [
        False,
        False,
    ]
    assert_rows(store.read("readings"), df)


def test_jdbc_append_writes_no_duplicates_on_task_retry(database, monkeypatch):
    original_write = database._write
    monkeypatch.setattr(
        database,
        "_write",
        lambda df, relation: [original_write(df, relation) for _ in range(2)],
    )
    database.append(table(SCHEMA, ROWS), "readings")
    assert_rows(database.read("readings"), ROWS)


def test_connection_options_are_built_from_settings(spark):
    # The host and credentials are dummy test values.
    mysql = open_store(
        spark,
        {
            "type": "MySQL",
            "host": "db.example",
            "database": "air",
            "user": "u",
            "password": "p",
        },
    )
    assert (
        mysql.url.startswith("jdbc:mysql://db.example:3306/air")
        and mysql.properties["password"] == "p"
    )
    crate = open_store(spark, {"type": "cratedb"})
    assert (crate.url, crate.properties["user"]) == (
        "jdbc:postgresql://localhost:5432/doc",
        "crate",
    )
    mongo = open_store(spark, {"type": "mongodb", "database": "air"})
    options = mongo.read_options({"collection": "c", "filter": {"a": 1}})
    assert options["collection"] == "c" and json.loads(options["aggregation.pipeline"])[
        0
    ] == {"$match": {"a": 1}}


def test_sanitize_columns_applies_naming_rules_and_rejects_collisions():
    df = table("`PM2.5` int, `Humidity[%]` int, `Raw H2` int", [])
    assert sanitize_columns(df).columns == ["PM2_5", "Humidity_P_", "Raw_H2"]
    assert sanitize_columns(df, "keep_dots").columns == [
        "PM2.5",
        "Humidity_P_",
        "Raw_H2",
    ]
    assert sanitize_columns(df, "unchanged").columns == df.columns
    with pytest.raises(ValueError, match="same name"):
        sanitize_columns(df.withColumn("raw_h2", F.lit(1)))


@pytest.fixture
def documents(spark, tmp_path):
    # Synthetic test documents; the last two lines are intentionally malformed.
    lines = [
        '{"_id": 1, "n": 1, "PM2.5": 120, "at": {"zone": "a", "_id": null}, "tags": [1, "x"]}'
    ]
    lines += ['{"n": 2, "PM2.5": "130"}']
    lines += [
        '{"n": 3, "PM2.5": 5, "ok": true}',
        '{"n": 4, "PM2.5": null}',
        '{"n": 5, "PM2.5": 1',
        '[{"n": 6}]',
    ]
    (tmp_path / "air").mkdir()
    (tmp_path / "air" / "export.json").write_text("\n".join(lines))
    return open_store(spark, {"type": "documents", "path": str(tmp_path)})


@pytest.mark.parametrize(
    ("wanted", "numbers"),
    [
        ({}, [1, 2, 3, 4]),
        ({"PM2.5": {"$gte": 5, "$lt": 120}}, [3]),
        ({"PM2.5": {"$in": ["130", None]}}, [2, 4]),
        ({"PM2.5": {"$ne": 5}, "at.zone": {"$exists": False}}, [2, 4]),
        ({"$or": [{"at.zone": {"$regex": "^a"}}, {"ok": True}]}, [1, 3]),
    ],
)
def test_document_filters(documents, wanted, numbers):
    assert (
        sorted(
            json.loads(line)["n"]
            for (line,) in collect_sorted_rows(documents.find("air", wanted))
        )
        == numbers
    )


def test_copy_overwrites_collection_and_preserves_all_fields_except_id(
    documents, tmp_path
):
    documents.replace(table("old int", [(1,)]), "dusty")
    assert documents.copy("air", {"PM2.5": {"$gt": 100}}, "dusty") == 2
    expected_doc = {
        "n": 1,
        "PM2.5": 120,
        "at": {"zone": "a", "_id": None},
        "tags": [1, "x"],
    }
    assert [
        json.loads(line) for (line,) in collect_sorted_rows(documents.lines("dusty"))
    ] == [expected_doc]
    assert [
        json.loads(path.read_text()) for path in (tmp_path / "dusty").rglob("part-*")
    ] == [expected_doc]
    assert documents.read("dusty").first().asDict() == {
        "PM2.5": 120,
        "at_zone": "a",
        "n": 1,
        "tags": '[1,"x"]',
    }


def test_invalid_requests_report_validation_errors():
    # The request bodies are synthetic test data.
    bodies = [
        None,
        '{"data": [1]}',
        '{"data": []}',
        '{"data": [{}], "days_to_predict": "2"}',
    ]
    bodies += ['{"data": [{"x": 1}, {"x": 2}], "days_to_predict": 10002}']
    parsed_df = parse_requests(table("id int, body string", enumerate(bodies)), "body")
    errors = [
        error for _, error in collect_sorted_rows(parsed_df.select("id", "problem"))
    ]
    assert len(set(errors[:4]) - {None}) == 4 and errors[4] is None
    assert_rows(
        build_scoring_rows(parsed_df, ["id"], {"x": "number"}),
        [(4, 1, 2.0, day) for day in range(1, 10_003)],
    )


def test_long_horizon_request_is_split_across_partitions():
    # The request is synthetic test data.
    parsed_df = parse_requests(
        table(
            "id int, body string", [(1, '{"data": [{}], "days_to_predict": 400000}')]
        ),
        "body",
    )
    partition_sizes = collect_sorted_rows(
        build_scoring_rows(parsed_df, ["id"], {})
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert (
        sum(count for (count,) in partition_sizes) == 400_000
        and len(partition_sizes) > 4
    )


def test_versioned_appends_are_idempotent_and_atomic(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 0):
        versioned_table.append(spark.range(batch_id, batch_id + 1), ("job", batch_id))
    with pytest.raises(Exception, match="interrupted"):
        versioned_table.append(
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('interrupted')) AS id"
            )
        )
    with pytest.raises(ValueError, match="stored as bigint"):
        versioned_table.append(table("id string", [("x",)]))
    versioned_table.append(table("note string, id long", [("new", 2)]))
    assert_rows(
        VersionedTable(spark, str(tmp_path)).read(), [(0, None), (1, None), (2, "new")]
    )


def test_versioned_table_resolves_latest_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for version in range(1, 7):
        versioned_table.replace(table("number int", [(version,)]))
        assert versioned_table.version().number == version
    assert collect_sorted_rows(versioned_table.read()) == [(6,)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))

    def upsert(*rows) -> None:
        updates_df = table("key int, version int", rows)
        versioned_table.merge(
            updates_df,
            F.col("key") % 2,
            lambda df: last_per_key(df, ["key"], ["version"]),
        )

    upsert()
    assert versioned_table.read().count() == 0
    upsert((1, 5), (2, 5), (3, 5))
    unaffected_files = versioned_table.read(parts=[0]).inputFiles()
    upsert((1, 6), (3, 4), (5, 1))
    assert_rows(versioned_table.read(), [(1, 6), (2, 5), (3, 5), (5, 1)])
    assert versioned_table.read(parts=[0]).inputFiles() == unaffected_files
    versioned_table.replace(table("key int", [(9,)]))
    assert len(versioned_table.superseded_folders()) == 3 and collect_sorted_rows(
        versioned_table.read()
    ) == [(9,)]


def test_csv_exports_are_sorted_and_preserve_special_characters(tmp_path):
    rows = [(3, 'say "hi",\nthen go'), (1, " Ünï 🌫 "), (2, "back\\slash")]
    export_csv(table("id int, name string", rows), str(tmp_path / "out"), ["id"])
    (part_path,) = (tmp_path / "out").glob("*.csv")
    with part_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["id", "name"],
            *[[str(key), name] for key, name in sorted(rows)],
        ]
    correlations_df = correlation_matrix(table("`a,b` int, flat int", [(0, 1), (2, 1)]))
    export_correlations(correlations_df, ["a,b", "flat"], str(tmp_path / "matrix.csv"))
    assert (tmp_path / "matrix.csv").read_text() == ',"a,b",flat\n"a,b",1.0,\nflat,,\n'


def test_temporary_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder_path(spark, "work").startswith(f"{checkpoint_dir}/work-")
    assert (
        materialize(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_metadata_files_are_never_overwritten(spark, tmp_path):
    files = Files(spark)
    path = str(tmp_path / "notes" / "a.json")
    files.create(path, "größe")
    with pytest.raises(FileExistsError):
        files.create(path, "other")
    assert (files.read(path), files.names(str(tmp_path / "notes"))) == (
        "größe",
        ["a.json"],
    )
