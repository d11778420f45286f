import gzip
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from greengold.plans.feeds import changefiles, snapshots
from greengold.plans.feeds.verification import verify_exports
from greengold.sources.exports import Export
from greengold.sources.store import Store
from tests.helpers import AS_OF, ago, row_multiset, pub_row


def exported_dois(export_df) -> list[str]:
    return sorted(row_multiset(export_df, "get_json_object(line, '$.doi')").elements())


def fail(*_):
    raise OSError("the storage is down")


def test_snapshot_part_files_concatenate_into_valid_gzip(
    spark, make_source, target, tmp_path
):
    documents = [
        '{"oa_status":\r\n"gold", "t": "é\\\\n"}',
        '{"oa_status": []}',
        '{"oa_status": null}',
        "{}",
        "{",
        None,
    ]
    source = make_source(
        pub=[
            {"id": str(key), "response_jsonb": text}
            for key, text in enumerate(documents)
        ]
    )
    snapshots.export_full_snapshot(
        spark, source, target, as_of=AS_OF, output=tmp_path / "out"
    )
    (snapshot_dir,) = (tmp_path / "out").iterdir()
    text = gzip.decompress(
        b"".join(part.read_bytes() for part in snapshot_dir.glob("part-*"))
    )
    assert sorted(text.decode().splitlines()) == [
        '{"oa_status":  "gold", "t": "é\\\\n"}',
        '{"oa_status": []}',
    ]
    manifest = Store(spark, source, target).read("snapshot_manifest")
    assert row_multiset(manifest) == row_multiset(
        [("snapshot_2024-01-31T000000.jsonl.gz", AS_OF, 2, len(text))]
    )


def test_verification_detects_missing_part_file(spark, make_source, target):
    source = make_source(pub=[pub_row("a", AS_OF, oa_status="gold")])
    snapshots.export_full_snapshot(spark, source, target, as_of=AS_OF)
    snapshots.export_daily_snapshot(spark, source, target, as_of=AS_OF)
    for part in Path(target).glob("exports/daily/*/part-*"):
        part.unlink()
    checks = verify_exports(spark, source, target)
    expected = [
        (snapshots.FULL_MANIFEST, 1, True),
        (snapshots.DAILY_MANIFEST, 0, False),
    ]
    assert row_multiset(checks, "manifest", "found_lines", "is_intact") == row_multiset(
        expected
    )


def test_failed_write_publishes_nothing(spark, make_source, target):
    store = Store(spark, make_source(), target)
    documents = spark.range(4, numPartitions=4).selectExpr(
        "IF(id = 3, raise_error('lost'), '{}') AS text"
    )
    with pytest.raises(PySparkException):
        Export(store, None, "manifest", "snapshot", AS_OF).publish(documents, "text")
    assert not list(Path(target).glob("exports/snapshot*"))
    assert not store.has("manifest")


def test_snapshots_expire_only_after_newer_snapshot_completes(
    spark, make_source, target, monkeypatch
):
    source = make_source(pub=[pub_row("a", AS_OF, oa_status="gold")])
    for days in (2, 1, 1):
        snapshots.export_daily_snapshot(spark, source, target, as_of=ago(days=days))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Export, "_enter", fail)
        snapshots.export_daily_snapshot(spark, source, target, as_of=AS_OF)
    assert row_multiset(
        Store(spark, source, target).read("daily_snapshots"), "expired"
    ) == row_multiset([False, False])
    snapshots_df = snapshots.export_daily_snapshot(spark, source, target, as_of=AS_OF)
    assert row_multiset(snapshots_df, "updated", "lines", "expired") == row_multiset(
        (ago(days=days), 1, days == 2) for days in range(3)
    )


def test_weekly_changefile_window_bounds_are_inclusive(spark, make_source):
    change_times = {
        "first": ago(days=9),
        "last": AS_OF,
        "early": ago(days=9, microseconds=1),
        "late": ago(microseconds=-1),
    }
    pub = [pub_row(doi, time) for doi, time in change_times.items()]
    pub += [
        pub_row(f"updated {time}", AS_OF) | {"updated": time}
        for time in (None, datetime(1043, 1, 1))
    ]
    assert exported_dois(
        changefiles.export_weekly_changefile(spark, make_source(pub=pub))
    ) == ["first", "last"]


def test_daily_changefile_exports_each_change_once(spark, make_source, target):
    changed_at = ago(hours=1)
    pub = [pub_row(doi, changed_at) for doi in ("unmarked", "behind", "level")]
    pub.append(pub_row("empty", changed_at) | {"response_jsonb": None})
    watermarks = {
        "behind": changed_at - timedelta(microseconds=1),
        "level": changed_at,
        "gone": None,
    }
    source = make_source(
        pub=pub,
        daily_export_dates=[
            {"id": k, "last_exported_update": v} for k, v in watermarks.items()
        ],
    )
    for _ in range(2):
        assert exported_dois(
            changefiles.export_daily_changefile(spark, source, target, as_of=AS_OF)
        ) == ["behind", "unmarked"]
    assert (
        exported_dois(
            changefiles.export_daily_changefile(
                spark, source, target, as_of=ago(days=-1)
            )
        )
        == []
    )
    store = Store(spark, source, target)
    assert row_multiset(store.read(changefiles.WATERMARK_TABLE)) == row_multiset(
        [*((row["id"], changed_at) for row in pub), ("gone", None)]
    )
    assert store.read(changefiles.STAGING_TABLE).isEmpty()


def test_replaying_old_run_after_cleanup_does_not_advance_watermarks(
    spark, make_source, target
):
    store = Store(spark, make_source(), target)
    for as_of in (AS_OF, ago(days=-1)):
        changefiles.export_daily_changefile(spark, store.source, target, as_of=as_of)
    for version_dir in store.superseded(changefiles.WATERMARK_TABLE):
        shutil.rmtree(version_dir)
    source = make_source(pub=[pub_row("came late", ago(hours=1))])
    assert (
        exported_dois(
            changefiles.export_daily_changefile(spark, source, target, as_of=AS_OF)
        )
        == []
    )
    assert store.read(changefiles.WATERMARK_TABLE).isEmpty()


@pytest.mark.parametrize("step", ["publish", "_enter"])
def test_failed_daily_export_does_not_lose_changes(
    spark, make_source, target, monkeypatch, step
):
    source = make_source(pub=[pub_row("a", ago(days=1))])
    store = Store(spark, source, target)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Export, step, fail)
        changefiles.export_daily_changefile(spark, source, target, as_of=AS_OF)
    assert store.read(changefiles.WATERMARK_TABLE).isEmpty()
    # The change is outside the lookback window by the next run, but is still exported in the failed run's file.
    assert (
        exported_dois(
            changefiles.export_daily_changefile(
                spark, source, target, as_of=ago(days=-5)
            )
        )
        == []
    )
    assert row_multiset(
        store.read("daily_changefile_manifest"), "updated", "lines"
    ) == row_multiset([(AS_OF, 1), (ago(days=-5), 0)])
    assert row_multiset(store.read(changefiles.WATERMARK_TABLE)) == row_multiset(
        [("a", ago(days=1))]
    )


def test_restart_reports_advanced_watermarks(spark, make_source, target):
    source = make_source(pub=[pub_row("a", AS_OF)], daily_export_dates=[{"id": "b"}])
    changefiles.stage_daily_changes(Store(spark, source, target), AS_OF)
    assert not Path(target, "exports").exists()
    watermarks = changefiles.daily_changefile_restart(spark, source, target)
    assert row_multiset(watermarks) == row_multiset(
        [("a", None, AS_OF, True), ("b", None, None, False)]
    )
    assert exported_dois(
        changefiles.export_daily_changefile(spark, source, target, as_of=AS_OF)
    ) == ["a"]
    assert row_multiset(
        changefiles.daily_changefile_restart(spark, source, target), "advanced"
    ) == row_multiset([False, False])


@pytest.mark.parametrize(
    ("now", "day"),
    [
        ("01-31T00:00", 1),
        ("02-01T07:59", 1),
        ("02-01T08:00", 8),
        ("02-01T08:30+01:00", 1),
    ],
)
def test_next_weekly_export_is_strictly_after_now(now, day):
    assert changefiles.next_weekly_export(
        datetime.fromisoformat(f"2024-{now}")
    ) == datetime(2024, 2, day, 8)
