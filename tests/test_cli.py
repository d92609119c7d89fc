"""End-to-end CLI tests, from arguments to stored tables."""

import pyarrow.parquet as pq
import pytest

from candlemill import schemas
from candlemill.cli import main
from candlemill.sources.database import SETTINGS_PREFIX, Database
from candlemill.streaming.rollover import DayLog
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import (
    to_arrow_table,
    make_df,
    frame_text,
    make_bars_from_closes,
    make_random_walk,
)


@pytest.fixture
def bar_file(tmp_path):
    def write(name, bars):
        pq.write_table(to_arrow_table(bars), tmp_path / f"{name}.parquet")
        return str(tmp_path / f"{name}.parquet")

    return write


def test_rollover_processes_available_inbox_files(spark, warehouse, bar_file):
    bars = make_bars_from_closes([1, 2, 3], step=86_400)
    inbox = warehouse.path("inbox")
    make_df(
        spark, [(bar.s, *bar) for bar in bars[1:]], schemas.POLLED_BAR_SCHEMA
    ).write.parquet(inbox)
    path_args = [
        "--bars",
        bar_file("raw", bars[:1]),
        "--inbox",
        inbox,
        "--warehouse",
        warehouse.root,
    ]
    main(["rollover", *path_args, "--once"], spark)
    assert_same_rows(DayLog.of(warehouse).history.read(), to_arrow_table(bars[:2]))


def test_live_ingests_selected_symbol_from_text_files(
    spark, warehouse, tmp_path, capsys
):
    bars = make_random_walk(40)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    lines = [
        '[{"ev":"status"}]',
        *map(frame_text, bars + make_random_walk(40, "OTHER")),
        "",
    ]
    (inbox / "frames.txt").write_text("\n".join(lines))
    path_args = [
        "--inbox",
        str(inbox),
        "--warehouse",
        warehouse.root,
        "--out",
        str(tmp_path / "out"),
    ]
    main(["live", *path_args, "--text", "--once", "--symbols", "AAA"], spark)
    assert_same_rows(warehouse.raw.read(), to_arrow_table(bars))
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(bars))
    assert "export-00001" in capsys.readouterr().out


def test_database_load_requires_jdbc_url(spark, warehouse, bar_file, configure):
    bars = make_random_walk(30)
    database = Database.in_process(spark)
    command = [
        "database",
        "--bars",
        bar_file("raw", bars),
        "--warehouse",
        warehouse.root,
    ]
    with pytest.raises(ValueError, match="jdbc.url"):
        main(command, spark)
    configure({f"{SETTINGS_PREFIX}url": database.url})
    main(command, spark)
    assert_same_rows(database.calc.read(), by_hand.build_calc_table(bars))


def test_open_close_looks_up_single_date(spark, bar_file, capsys):
    command = [
        "open-close",
        "--bars",
        bar_file("raw", make_bars_from_closes([3, 4, 5])),
        "AAA",
    ]
    main([*command, "2024-01-02"], spark)
    assert capsys.readouterr().out == "AAA 2024-01-02: open 3.0, close 5.0\n"
    with pytest.raises(SystemExit, match="no bars"):
        main([*command, "2024-01-03"], spark)


def test_named_query_writes_result_to_parquet(spark, bar_file, tmp_path):
    bar_file("raw_bars", make_bars_from_closes([3, 4, 5]))
    main(
        [
            "query",
            "bar_counts",
            "--data",
            str(tmp_path),
            "--out",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "out")["n_bars"].to_pylist() == [3]
