"""End-to-end CLI tests, from saved API responses to a printed report. Customer data is synthetic."""

import json
from pathlib import Path

import pytest

from orderloom.cli import COMMANDS, main
from orderloom.sources.published import Publication
from tests.support import get_data_dir, order, collect_sorted_rows


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and f"orderloom {name}" in capsys.readouterr().out


def test_end_to_end_from_responses_to_reports(spark, tmp_path, capsys):
    created_at = "2024-05-20T12:00:00Z"
    buyer = {"userProfileId": "U1", "email": "alias-1.mask.example"}
    responses = {
        "documents": order(
            "a",
            creationDate=created_at,
            salesChannel="1",
            value=1250,
            clientProfileData=buyer,
        ),
        "pages": {"list": [{"orderId": "a", "creationDate": created_at}]},
        "profiles": {"id": "r1", "userId": "U1", "email": "real@example.com"},
    }
    for name, response in responses.items():
        (tmp_path / name).write_text(json.dumps(response))

    def run_cli(command, *path_options):
        main(
            [
                "--now",
                "2024-06-01T12:00:00Z",
                *command.split(),
                *(f"--{name}={tmp_path / name}" for name in path_options),
            ]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    run_cli("land", "landing", "documents", "pages")
    run_cli("queued-ingest", "store", "landing", "profiles")
    assert run_cli("report order_series --grain month", "store") == [
        {"period": "2024-05-01", "orders": 1, "revenue": 1250}
    ]
    assert run_cli("report order_series --channel 2", "store") == []
    assert [
        row["email"] for row in run_cli("report top_customers --limit 1", "store")
    ] == ["real@example.com"]

    run_cli("report sales_cube --all-channels --format csv", "store", "publish-to")
    assert collect_sorted_rows(
        Publication.open(spark, str(tmp_path / "publish-to")).read("sales_cube"),
        "revenue",
    ) == [(1250,)]


def test_report_raises_on_missing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["report", "sales_summary", "--store", str(tmp_path)])


@pytest.mark.parametrize(
    "command",
    [
        "explain-failures --landing {samples}",
        "check amounts --landing {samples}",
        "check backlog --landing {samples}",
        "check restatement --landing {samples} --landed-since 2019-12-25",
        "predict forecast --cut-off 2019-10-01 --output {output}",
        "report coupon_performance --start 2019-01-01 --all",
    ],
)
def test_commands_print_json_lines_for_adopted_store(
    spark, store_path, tmp_path, capsys, command
):
    paths = {"samples": get_data_dir("sf0.001"), "output": tmp_path / "output"}
    main(["adopt", "--store", store_path, "--tables", paths["samples"]])
    main(
        [
            "--now",
            "2020-01-01",
            *(arg.format(**paths) for arg in command.split()),
            "--store",
            store_path,
        ]
    )
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()]


@pytest.mark.parametrize("wanted_by", ["--rescan", "--refresh", "--backlog"])
def test_fetch_list_is_readable_as_plain_json_files(
    spark, store_path, tmp_path, capsys, wanted_by
):
    sample_dir = get_data_dir("sf0.001")
    output_arg = f"--output={tmp_path / 'list'}"
    main(["adopt", "--store", store_path, "--tables", sample_dir])
    path_args = ["--store", store_path, "--landing", sample_dir, output_arg]
    main(["--now=2020-01-01", "fetch-list", wanted_by, *path_args, "--format=json"])
    main(["locate", output_arg])
    files = Path(capsys.readouterr().out.strip()).glob("*.json")
    assert [
        json.loads(line)["order_id"]
        for file in files
        for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    "name",
    ["drain", "resume", "ingest", "refresh", "queued-ingest", "backfill-history"],
)
def test_load_commands_support_email_conflict_flag_but_not_landed_since(name):
    assert (
        "--landed-since" not in COMMANDS[name][1]
        and "--refuse-email-conflicts" in COMMANDS[name][1]
    )


def test_exits_when_result_exceeds_print_limit(spark, monkeypatch):
    monkeypatch.setattr("orderloom.cli.MAX_PRINTED_ROWS", 2)
    with pytest.raises(SystemExit, match="--publish-to"):
        main(["conversion", "--tables", get_data_dir("sf0.001")])
