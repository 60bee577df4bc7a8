from fundloom.cli import build_parser, main


def test_help_lists_jobs():
    assert "forecast_return_ranges" in build_parser().format_help()


def test_load_then_query(spark, tmp_path, capsys):
    (tmp_path / "nav_history.csv").write_text(
        "code,date,nav\nA,1-1-2024,7.25\nA,3-1-2024,8\n"
    )
    warehouse_dir = str(tmp_path / "warehouse")
    main(
        [
            "load_warehouse",
            str(tmp_path),
            "--processed",
            str(tmp_path / "processed"),
            "--warehouse",
            warehouse_dir,
        ]
    )
    assert "fact_nav" in capsys.readouterr().out
    main(
        [
            "sql",
            warehouse_dir,
            "SELECT sum(nav) AS total FROM fact_nav",
            "--save",
            str(tmp_path / "answer"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "answer")).first().total == 22.5
