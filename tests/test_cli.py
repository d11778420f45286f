from datetime import datetime
from inspect import signature
from pathlib import Path

import pytest

from greengold import cli
from greengold.sources.sinks import TooFewRowsError
from tests.helpers import AS_OF, row_multiset


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_job_runs_with_options_and_writes_result(
    spark, make_source, target, tmp_path, capsys
):
    source = make_source(api_live=[{"oa_status": "gold"}])
    path_args = [
        "--source",
        source,
        "--target",
        target,
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(
        ["log_articles_by_status", *path_args, "--as-of", "2025-05-01T02:00+02:00"]
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/result")) == row_multiset(
        [("gold", datetime(2025, 5, 1), 1)]
    )
    assert "gold" in capsys.readouterr().out


def test_row_count_checks_default_to_production_thresholds(make_source):
    source = make_source(
        api_live=[{"journal_is_oa": True, "journal_issn_l": "j", "year": "2020"}]
    )
    with pytest.raises(TooFewRowsError, match="at least 99999"):
        cli.main(["replace_oa_journal_years", "--source", source])


def test_options_match_job_signature():
    parser = cli.build_parser(AS_OF)
    options = parser.parse_args(["warehouse_ingest", "--source", "s", "--strict"])
    assert (options.as_of, options.strict, options.target) == (AS_OF, True, None)
    with pytest.raises(SystemExit):
        parser.parse_args(["stream_versions", "--source", "s"])


def test_jobs_require_as_of_when_target_is_set(target):
    jobs_with_as_of = [
        job
        for job in cli.discover_jobs().values()
        if "as_of" in signature(job).parameters
    ]
    assert jobs_with_as_of
    for job in jobs_with_as_of:
        with pytest.raises(TypeError, match="needs as_of"):
            job(None, "source", target)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
