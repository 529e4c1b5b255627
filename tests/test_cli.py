import inspect

import pytest

from rentmark.cli import JOBS, OPTIONS, main
from rentmark.operators.baseline import Baseline
from rentmark.sources import store
from rentmark.sources.tables import read_pairs, table_path
from tests import made_up


@pytest.mark.parametrize("job", JOBS)
def test_required_job_parameters_have_cli_options(job):
    parameters = inspect.signature(JOBS[job]).parameters.values()
    assert {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    } <= {"spark", *OPTIONS}


def test_jobs_can_be_chained(spark, awkward_dir, out, capsys):
    main(
        [
            "cap-pairs",
            "--pairs",
            table_path(awkward_dir, "analog_pairs"),
            "--out",
            out,
            "--caps",
            '{"rooms": 1}',
        ]
    )
    main(["study-prices", "--pairs", f"{out}/pairs", "--out", out])
    assert "high_fence" in capsys.readouterr().out
    expected = (
        read_pairs(spark, awkward_dir).filter("a_rooms <= 1 AND b_rooms <= 1").count()
    )
    assert store.load(spark, f"{out}/census").first().n_rows == expected


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, out, capsys):
    main(["list"])
    assert "pair_census: Exact counts" in capsys.readouterr().out
    main(["query", "--name", "pair_census", "--data", awkward_dir, "--out", out])
    assert store.load(spark, f"{out}/pair_census").count() == 1
    with pytest.raises(SystemExit):
        main(["query", "--name", "no_such_query", "--data", awkward_dir])


@pytest.mark.parametrize(
    ("option", "text", "value"),
    [
        ("averaging", "12", (12, "mean")),
        ("averaging", "all,median", (None, "median")),
        ("analog_counts", "8,all", [8, None]),
        (
            "grid",
            '{"near": {"3": {"analogs_num": 3}}}',
            {("near", 3): Baseline(analogs_num=3)},
        ),
    ],
)
def test_parses_option_values(option, text, value):
    assert OPTIONS[option].read(None, text) == value


def test_stream_processes_backlog_in_batches_of_configured_size(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i, row in enumerate(made_up.make_edge_case_tables()["pair_arrivals"][:3]):
        made_up.write_parquet([row], "pair_arrivals", landing_dir / f"{i}.parquet")
    main(
        [
            "stream-analogs",
            "--stream",
            str(landing_dir),
            "--out",
            out,
            "--files-per-batch",
            "2",
        ]
    )
    assert store.StoredTable(spark, f"{out}/latest_analogs").tags() == {
        "batch-0",
        "batch-1",
    }
