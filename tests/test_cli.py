import pytest

from forgepulse import Store, cli
from tests.support import rows


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_lists_jobs_with_descriptions(capsys):
    cli.main([])
    assert "Upsert the hub's issue pages" in capsys.readouterr().out


def test_job_writes_tables_to_specified_store(spark, tiny, tmp_path, capsys):
    cli.main(["load_clones", "--source", tiny, "--store", str(tmp_path)])
    assert "unique_clones" in capsys.readouterr().out
    assert not Store(spark, root=str(tmp_path)).read("clones").isEmpty()


def test_writes_metric_output_with_scope_and_options(spark, tiny, tmp_path):
    options = "--repo 1 --begin 2024 --set name=issues_new --set period=year --set as_of=now".split()
    cli.main(
        ["serve_metric", "--source", tiny, "--output", str(tmp_path / "out"), *options]
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out")), "repo_id", "year(period_start)"
    ) == [(1, 2024)]


def test_rejects_unsupported_job_option(tiny, capsys):
    with pytest.raises(SystemExit):
        cli.main(["load_clones", "--source", tiny, "--group", "1"])
    assert "takes no scope" in capsys.readouterr().err
