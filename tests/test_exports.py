"""Tests for unioning exports with different locations, formats and schemas."""

import json
import os
import shutil
from dataclasses import asdict, replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

from appgauge import Store, Tables
from appgauge.cli import main
from appgauge.jobs import export_union, rollup
from appgauge.operators.reconciliation import (
    conform_to_schema,
    plan_field_actions,
    build_value_count_exprs,
)
from appgauge.operators.validation import InvalidInputError
from appgauge.settings import DEMO_SETTINGS
from appgauge.sources import schemas
from appgauge.sources.exports import Export, Exports
from appgauge.sources.file_sets import FileSet
from tests.builders import (
    arrow_table,
    event,
    make_df,
    write_export_shards,
    march_date,
    corrupt_files_in_place,
    stopping_before_commit,
    values,
)
from tests.compare import assert_same_table

TARGET_SCHEMA = "id long, info struct<a: string, b: string>, items array<struct<n: long, x: double>>"


def parse_json_rows(spark, schema, *rows):
    json_df = spark.createDataFrame([(json.dumps(row),) for row in rows], "text string")
    return json_df.select(from_json("text", schema).alias("row")).select("row.*")


def test_fields_are_matched_by_name_at_every_depth(spark):
    source_ddl = "items array<struct<N: string, y: int>>, Info struct<b: string, a: string>, `c.d` int"
    populated_row = {
        "items": [{"N": "7", "y": 1}, None, {}],
        "Info": {"a": "A", "b": "B"},
        "c.d": 1,
    }
    df = parse_json_rows(spark, source_ddl, populated_row, {})
    target_schema = StructType.fromDDL(TARGET_SCHEMA)
    assert conform_to_schema(df, target_schema).collect() == [
        (None, ("A", "B"), [(7, None), None, (None, None)]),
        (None, None, None),
    ]
    assert plan_field_actions(df.schema, target_schema) == [
        ("id", "filled", None),
        ("info.a", "kept", "string"),
        ("info.b", "kept", "string"),
        ("items.n", "cast", "string"),
        ("items.x", "filled", None),
        ("items.y", "dropped", "int"),
        ("c.d", "dropped", "int"),
    ]


def test_values_are_counted_per_array_element(spark):
    row = {"info": {"a": ""}, "items": [{"n": 1, "x": "NaN"}, None, {"n": 0, "x": 0.5}]}
    df = parse_json_rows(spark, TARGET_SCHEMA, row, {})
    assert df.select(*build_value_count_exprs(df.schema).values()).collect() == [
        (0, 1, 0, 2, 1),
        (0,) * 5,
    ]


@pytest.mark.parametrize(("kind", "value"), [("string", "soon"), ("double", 2.5)])
def test_lossy_cast_raises(spark, kind, value):
    df = parse_json_rows(spark, f"id {kind}", {"id": value})
    with pytest.raises(Exception, match=f"id cannot become bigint: {value}"):
        conform_to_schema(df, StructType.fromDDL(TARGET_SCHEMA)).collect()


def test_timestamp_casts_to_microseconds_and_scalar_to_struct_is_rejected(spark):
    target_schema = StructType.fromDDL(TARGET_SCHEMA)
    assert (
        conform_to_schema(
            spark.sql("SELECT timestamp_micros(12345) AS id"), target_schema
        )
        .first()
        .id
        == 12345
    )
    with pytest.raises(InvalidInputError, match="info is string, not struct"):
        conform_to_schema(spark.sql("SELECT 'flat' AS info"), target_schema)


def test_union_is_incremental_and_retains_rows_of_failed_export(spark, store, tmp_path):
    nested_events = [
        event(app="nested", at=march_date(day), intraday=day > 1, step="a")
        for day in (1, 2, 2)
    ]
    json_path = tmp_path / "elsewhere" / "lines.json"
    json_path.parent.mkdir()
    record = {
        "table_date": "2025-03-01",
        "is_intraday": False,
        "event_timestamp": "17",
        "extra": 1,
    }
    json_path.write_text(json.dumps(record))
    shards_dir = f"{write_export_shards(tmp_path / 'shards', nested_events)}/nested"
    exports = [
        Export("nested", shards_dir, schema=schemas.SHARD_FILE, shard_folders=True),
        Export("lines", str(json_path), "json"),
    ]

    def run_union(*exports):
        failures = export_union.union_exports(
            store, Exports(spark, exports), DEMO_SETTINGS
        )
        failed_df = store.read(export_union.STATUS).filter(
            "status = 'failed' AND error IS NOT NULL"
        )
        assert values(failed_df, "app") == sorted(failures)
        return sorted(failures)

    def read_app_events(app):
        return export_union.read_unified_events(store).filter(col("app") == app)

    with stopping_before_commit(after=1):
        run_union(*exports)
    assert run_union(*exports) == []
    assert_same_table(
        read_app_events("nested"), make_df(spark, "app_events", nested_events)
    )

    corrupt_files_in_place(tmp_path / "shards")
    write_export_shards(
        tmp_path / "shards",
        [final_event := event(app="nested", at=march_date(2), country=None)],
    )
    # Use a deliberately non-numeric timestamp so the cast fails.
    json_path.write_text(json.dumps(record | {"event_timestamp": "noon"}))
    missing_export = replace(
        exports[0], app="missing", location=str(tmp_path / "nowhere")
    )
    assert run_union(*exports, missing_export) == ["lines", "missing"]
    assert_same_table(
        read_app_events("nested"),
        make_df(spark, "app_events", [*nested_events, final_event]),
    )
    assert values(read_app_events("lines"), "event_timestamp", "geo") == [(17, None)]
    report_df = store.read(export_union.FIELDS).filter(
        "field RLIKE 'country|extra|table_date|t_time'"
    )
    assert values(report_df, "app", "field", "action", "events", "non_null") == [
        ("lines", "event_timestamp", "cast", 1, 1),
        ("lines", "extra", "dropped", 1, None),
        ("lines", "geo.country", "filled", 1, 0),
        ("lines", "table_date", "cast", 1, 1),
        ("nested", "event_timestamp", "kept", 4, 4),
        ("nested", "geo.country", "kept", 4, 3),
        ("nested", "table_date", "derived", 4, 4),
    ]


def test_updating_one_app_does_not_rewrite_other_apps_for_same_date(
    spark, store, tmp_path
):
    def run_union(*rows):
        root = write_export_shards(tmp_path / "shards", list(rows))
        exports = [
            Export(app, f"{root}/{app}", shard_folders=True) for app in ("calm", "busy")
        ]
        assert not export_union.union_exports(
            store, Exports(spark, exports), DEMO_SETTINGS
        )
        return store.folders(export_union.UNIFIED_EVENTS)

    before = run_union(
        event(app="calm", intraday=True), event("early", app="busy", intraday=True)
    )
    corrupt_files_in_place(Path(store.root, export_union.UNIFIED_EVENTS.name))
    shutil.rmtree(tmp_path / "shards" / "busy")
    after = run_union(event("final", app="busy"))
    updated_key = "2025-03-10.final.all.busy"
    unchanged_key = "2025-03-10.intraday.all.calm"
    assert (sorted(after), after[unchanged_key]) == (
        [updated_key, unchanged_key],
        before[unchanged_key],
    )
    final_events_df = export_union.read_unified_events(store).filter("NOT is_intraday")
    assert values(final_events_df, "app", "event_name") == [("busy", "final")]


def write_export_file(path, day, **fields):
    path.parent.mkdir(parents=True, exist_ok=True)
    row = {"table_date": march_date(day), "is_intraday": False, **fields}
    if path.suffix == ".json":
        path.write_text(json.dumps(row, default=str))
    else:
        pq.write_table(pa.Table.from_pylist([row]), path)
    return path


def schema_merge_report(store, export, *field_names):
    assert not export_union.union_exports(
        store, Exports(store.spark, [export]), DEMO_SETTINGS
    )
    report_df = store.read(export_union.FIELDS).filter(col("field").isin(*field_names))
    return values(report_df, "field", "action", "found_as", "non_null")


def test_files_with_same_schema_share_a_scan_regardless_of_order(spark, tmp_path):
    files = [
        write_export_file(tmp_path / f"{n}.parquet", 1, x=str(n) if n % 2 else n)
        for n in range(5)
    ]
    scans = FileSet(spark, "parquet").scans(file.as_uri() for file in files)
    assert [values(scan.rows, "x") for scan in scans] == [[0, 2, 4], ["1", "3"]]
    assert FileSet(spark, "parquet").scans([]) == []


def test_handles_schema_drift_within_one_export(store, tmp_path):
    export_dir = tmp_path / "drifting"
    field_names = ("event_timestamp", "geo.city", "geo.country")
    oldest_file = write_export_file(
        export_dir / "1.parquet", 1, event_timestamp="11", geo={"city": "Ulm"}
    )
    write_export_file(
        export_dir / "2.parquet", 2, event_timestamp=22, geo={"country": "Japan"}
    )
    write_export_file(export_dir / "3.parquet", 3, event_timestamp=33)
    export = Export("drifting", str(export_dir))
    assert schema_merge_report(store, export, *field_names) == [
        ("event_timestamp", "cast", "bigint | string", 3),
        ("geo.city", "dropped", "string", None),
        ("geo.country", "kept", "string", 1),
    ]
    unified_rows = values(
        export_union.read_unified_events(store), "event_timestamp", "geo"
    )
    assert unified_rows == [(11, (None,)), (22, ("Japan",)), (33, None)]

    oldest_file.unlink()
    corrupt_files_in_place(export_dir)
    assert schema_merge_report(store, export, *field_names) == [
        ("event_timestamp", "kept", "bigint", 2),
        ("geo.country", "kept", "string", 1),
    ]


def test_schema_inference_reads_only_new_files(store, tmp_path):
    export_dir = tmp_path / "lines"
    field_names = ("event_timestamp", "geo.country")
    export = Export("lines", str(export_dir), "json")
    first_file = write_export_file(
        export_dir / "1.json", 1, event_timestamp="11", geo=None, event_params=[]
    )
    assert schema_merge_report(store, export, *field_names) == [
        ("event_timestamp", "cast", "string", 1),
        ("geo.country", "filled", None, 0),
    ]
    # Deliberately corrupt the file so that reading it again would fail.
    original_stat = first_file.stat()
    first_file.write_text("?" * original_stat.st_size)
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_export_file(
        export_dir / "2.json", 2, event_timestamp=22, geo={"country": "Japan"}
    )
    assert schema_merge_report(store, export, *field_names) == [
        ("event_timestamp", "cast", "bigint | string", 2),
        ("geo.country", "kept", "string", 1),
    ]


@pytest.mark.parametrize("schema", [None, schemas.APP_EVENTS])
def test_reads_nested_files_and_names_with_special_characters(spark, tmp_path, schema):
    file_names = ["2025/03/deep.parquet", "a b+%41[1]{2}*.parquet", "top.parquet"]
    for name in file_names:
        write_export_file(tmp_path / "export" / name, 1, event_name=name)
    exports = Exports(spark, [Export("deep", str(tmp_path / "export"), schema=schema)])
    assert values(exports.events(), "event_name") == file_names


def test_shard_columns_are_read_from_partition_directories(store, tmp_path):
    partition_dir = tmp_path / "export" / "table_date=2025-03-04" / "is_intraday=true"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"event_name": ["purchase"]}), partition_dir / "part.parquet"
    )
    export = Export("partitioned", str(tmp_path / "export"))
    assert schema_merge_report(store, export, "table_date") == [
        ("table_date", "kept", "date", 1)
    ]
    unified_rows = values(
        export_union.read_unified_events(store),
        "table_date",
        "is_intraday",
        "event_name",
    )
    assert unified_rows == [(march_date(4), True, "purchase")]


@pytest.mark.parametrize(
    ("folder", "shard_folders"),
    [("table_date=2025-03-0{}/is_intraday=false", False), ("events_2025030{}", True)],
)
def test_date_filter_prunes_raw_export_partitions(
    spark, tmp_path, folder, shard_folders
):
    for day in (1, 2):
        (shard_dir := tmp_path / folder.format(day)).mkdir(parents=True)
        pq.write_table(
            pa.table({"event_name": [f"day {day}"]}), shard_dir / "part.parquet"
        )
    corrupt_files_in_place(tmp_path / folder.format(1))
    export = Export(
        "dated", str(tmp_path), "parquet", "event_name string", shard_folders
    )
    events_df = Tables(spark, str(tmp_path), shards=Exports(spark, [export])).events(
        DEMO_SETTINGS
    )
    assert values(
        events_df.filter(col("table_date") == march_date(2)), "event_name"
    ) == ["day 2"]


def test_jobs_read_raw_exports_or_unified_events(spark, tmp_path):
    pq.write_table(
        arrow_table("app_events", [event("purchase")]), tmp_path / "own.parquet"
    )
    config_path = tmp_path / "exports.json"
    unified_dir = tmp_path / "united"
    config_path.write_text(
        json.dumps([asdict(Export("renamed", str(tmp_path / "own.parquet")))])
    )
    assert (
        main(
            [
                "unite-exports",
                "--exports",
                str(config_path),
                "--store",
                str(unified_dir),
            ]
        )
        == 0
    )
    for option, source in (("--exports", config_path), ("--events", unified_dir)):
        path_args = ["--tables", str(tmp_path), "--store", str(tmp_path / option)]
        assert main(["run", "user-days", option, str(source), *path_args]) == 0
        user_days_df = Store(spark, tmp_path / option).read(rollup.USER_DAYS)
        assert values(user_days_df, "app", "purchases") == [("renamed", 1)]


def test_union_skips_shuffle_when_files_are_clustered_by_shard(store, tmp_path):
    (export_dir := tmp_path / "export").mkdir()
    for name in ("a", "b"):
        pq.write_table(
            arrow_table("app_events", [event(name)] * 5000),
            export_dir / f"{name}.parquet",
        )
    report = schema_merge_report(store, Export("long", str(export_dir)), "event_name")
    assert report == [("event_name", "kept", "string", 10_000)]
    # A shuffle would have merged the shard into a single output file.
    unified_df = export_union.read_unified_events(store)
    assert (len(unified_df.inputFiles()), unified_df.count()) == (2, 10_000)
