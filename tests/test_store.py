"""Tests for store commits, published report documents and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from appgauge import Store
from appgauge.execution import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from appgauge.sinks.reports import Attachment, Report, Section, define_report_table
from appgauge.sinks.store import Table
from tests.builders import (
    read_documents,
    read_section_rows,
    stopping_before_commit,
    values,
)

COUNTS = Table("counts", "app string, n bigint", partition="app")
DOCUMENTS = define_report_table("report")


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        return spark.createDataFrame(
            pa.Table.from_pylist([{"app": app, "n": n} for app, n in pairs])
        )

    return make_df


def test_replace_changes_only_written_and_listed_partitions(store, rows):
    store.commit(
        COUNTS.overwrite(
            rows(("kept a/b=c%", 1), ("", 2), ("replaced", 3), ("gone", 4))
        )
    )
    folders_before = store.folders(COUNTS)
    store.commit(COUNTS.replace(rows(("replaced", 5)), ["gone"]))
    assert values(store.read(COUNTS), "app", "n") == [
        ("", 2),
        ("kept a/b=c%", 1),
        ("replaced", 5),
    ]
    assert store.folders(COUNTS)["kept a/b=c%"] == folders_before["kept a/b=c%"]
    assert store.touched(COUNTS, rows(("", 0), ("new", 0))) == [""]


def test_interrupted_commit_leaves_tables_and_marks_unchanged(spark, store, rows):
    store.commit(COUNTS.overwrite(rows(("a", 1))), marks={"step": 1})
    with stopping_before_commit():
        store.commit(COUNTS.overwrite(rows(("a", 2))), marks={"step": 2})
    for store_view in (store, Store(spark, store.root)):
        assert (values(store_view.read(COUNTS), "n"), store_view.mark("step")) == (
            [1],
            1,
        )


def test_reader_keeps_its_snapshot_after_overwrite(store, rows):
    store.commit(COUNTS.overwrite(rows(("a", 1))))
    snapshot_df, (folder,) = store.read(COUNTS), store.folders(COUNTS).values()
    store.commit(COUNTS.overwrite(snapshot_df.selectExpr("app", "n + 1 AS n")))
    assert (values(snapshot_df, "n"), values(store.read(COUNTS), "n")) == ([1], [2])
    assert store.retired_paths() == [
        f"{store.root}/manifests/{1:010d}.json",
        folder.rsplit("/", 1)[0],
    ]


def test_stale_writer_cannot_overwrite_newer_commit(spark, store):
    stale_store = Store(spark, store.root)
    store.commit(marks={"by": "first"})
    with pytest.raises(FileExistsError):
        stale_store.commit(marks={"by": "second"})
    assert Store(spark, store.root).mark("by") == "first"


def test_stale_store_does_not_list_newer_write_as_retired(spark, store, rows):
    store.commit(COUNTS.overwrite(rows(("a", 1))))
    stale_store = Store(spark, store.root)
    store.commit(COUNTS.overwrite(rows(("a", 2))))
    assert stale_store.retired_paths() == store.retired_paths()


def test_documents_sort_arrays_and_preserve_nulls(store, rows):
    section = Section(
        lambda: rows(("a", 1), ("a", None), ("a", 3), ("no head", 1)), "-n"
    )
    store.commit(
        *Report(
            store, DOCUMENTS, lambda: rows(("a", None), ("b", 7)), {"items": section}
        ).writes()
    )
    assert read_documents(store, DOCUMENTS) == {
        "a": {
            "app": "a",
            "n": None,
            "items": [{"n": None}, {"n": 3}, {"n": 1}],
            "attached": [],
        },
        "b": {"app": "b", "n": 7, "items": [], "attached": []},
    }


@pytest.mark.parametrize("size", [3, 60_000])
def test_report_layout_is_independent_of_row_count(
    spark, store, rows, small_partitions, size
):
    items_df = spark.range(size).selectExpr("'big' AS app", "id AS n").repartition(5)
    sections = {
        "inline": Section(lambda: items_df, "-n"),
        "beside": Attachment(lambda: items_df, "-n"),
    }
    report = Report(store, DOCUMENTS, lambda: rows(("big", 0), ("none", 0)), sections)
    store.commit(*report.writes())
    documents = read_documents(store, DOCUMENTS)
    for app, count in (("big", size), ("none", 0)):
        document, expected = documents[app], [{"n": n} for n in reversed(range(count))]
        assert document["attached"] == ["beside"]
        assert document["beside"] == {"table": "report.beside", "rows": count}
        assert document["inline"] == expected
        assert read_section_rows(store, document, "beside") == [
            {"app": app, **row} for row in expected
        ]


def test_in_progress_write_is_not_listed_as_retired(spark, store, rows):
    store.commit(COUNTS.overwrite(rows(("a", 1))))
    with stopping_before_commit():
        store.commit(COUNTS.overwrite(rows(("a", 2))))
    assert Store(spark, store.root).retired_paths() == []

    replaced_and_orphaned_paths = sorted(map(str, Path(store.root, "counts").iterdir()))
    store.commit(COUNTS.overwrite(rows(("a", 2))))
    assert [
        path for path in store.retired_paths() if "/counts/" in path
    ] == replaced_and_orphaned_paths


def test_materialize_writes_to_shared_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in path


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    def make_dir():
        return Path(create_scratch_dir(spark, "test").removeprefix("file:"))

    existing_dir = make_dir()
    with scratch_scope():
        scoped_dirs = run_concurrently(spark, make_dir, make_dir)
        assert all(folder.exists() for folder in scoped_dirs)
    assert [folder.exists() for folder in (existing_dir, *scoped_dirs, make_dir())] == [
        True,
        False,
        False,
        True,
    ]


def test_shared_dir_must_be_configured_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
