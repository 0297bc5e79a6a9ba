from __future__ import annotations

import pytest

from bloomtide.cli import build_parser, main
from bloomtide.jobs import JOBS
from tests.support import assert_rows, day, make_sale


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_parsed_by_job_parameter_type():
    options = build_parser().parse_args(
        "auction_daily_landing --data-dir d --days 2024-02-20 2024-02-21".split()
    )
    assert options.days == [day("2024-02-20"), day("2024-02-21")]
    for invalid_args in (
        "upsert_counts --data-dir d --run-date 2024-02-30",
        "fetch_feeds --data-dir d",
    ):
        with pytest.raises(SystemExit):
            build_parser().parse_args(invalid_args.split())


@pytest.mark.parametrize(
    ("arguments", "table", "amounts"),
    [
        ("top_varieties --places 1", "top_varieties", [(20,)]),
        ("stream_daily_unit_price --files-per-batch 1", "live_daily_prices", [(30,)]),
    ],
)
def test_job_writes_table_to_output_directory(
    tables, warehouse, arguments, table, amounts
):
    data_dir = tables(
        auction_results=[
            make_sale("2024-01-05", n, 1, variety_name=str(n)) for n in (10, 20)
        ]
    )
    main([*arguments.split(), "--data-dir", data_dir, "--out-dir", warehouse.root])
    assert_rows(warehouse.read(table).select("tot_amt"), amounts)
