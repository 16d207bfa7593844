import pytest

from tallyforge import cli
from tallyforge.sources.tables import read_table
from tallyforge.streaming.weblog import hourly_404_table
from tests import samples
from tests.support import read_table_lines, collect_tuples, write_text


def test_every_job_prints_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit):
            cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
        assert "--output" in capsys.readouterr().out


def test_report_traffic_end_to_end(spark, odd_data, tmp_path):
    log_path = write_text(
        tmp_path / "access.log", read_table_lines(odd_data, "access_log")
    )
    output_dir = str(tmp_path / "out")
    cli.main(["report-traffic", "--log", log_path, "--output", output_dir])
    assert read_table(spark, output_dir, "audit").first().rejected_lines == len(
        samples.MALFORMED_LOG_LINES
    )
    rejects_df = (
        read_table(spark, output_dir, "first_rejects").orderBy("line_id").select("line")
    )
    assert collect_tuples(rejects_df) == [
        (line or "",) for line in samples.MALFORMED_LOG_LINES[:20]
    ]
    frequent_hosts = dict(
        collect_tuples(read_table(spark, output_dir, "frequent_host_examples"))
    )
    assert "busy.example" in frequent_hosts and "ten.example" not in frequent_hosts
    assert 0 < read_table(spark, output_dir, "not_found_examples").count() <= 40


def test_evaluate_matching_end_to_end(spark, odd_data, tmp_path):
    tables_by_flag = {
        "--shop": "shop_catalog",
        "--feed": "feed_catalog",
        "--gold": "gold_lines",
    }
    options = {
        flag: write_text(tmp_path / name, read_table_lines(odd_data, name))
        for flag, name in tables_by_flag.items()
    }
    options |= {
        "--stop-words": write_text(tmp_path / "stop.txt", ["the"]),
        "--output": str(tmp_path / "out"),
    }
    cli.main(
        ["evaluate-matching", *(arg for option in options.items() for arg in option)]
    )
    sizes_df, thresholds_df = (
        read_table(spark, options["--output"], name) for name in ("sizes", "thresholds")
    )
    assert (
        thresholds_df.filter("threshold_pct = 0").first().true_pos
        == sizes_df.first().gold_pairs
    )
    header_counts_df = read_table(spark, options["--output"], "audit").select(
        "table_name", "header_lines"
    )
    assert dict(collect_tuples(header_counts_df)) == dict.fromkeys(
        tables_by_flag.values(), 2
    )


def test_job_settings_are_exposed_as_cli_options(spark, odd_data, tmp_path):
    ratings_path = f"{odd_data}/rating_lines.parquet"
    cli.main(
        [
            "store-factors",
            "--ratings",
            ratings_path,
            "--output",
            str(tmp_path),
            "--rank",
            "3",
            "--iterations",
            "1",
        ]
    )
    assert len(read_table(spark, str(tmp_path), "factors").first().factors) == 3


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path):
    log_path = write_text(
        tmp_path / "access.log",
        [samples.make_log_line(code=404), samples.make_log_line()],
    )
    cli.main(
        ["follow-hourly-404", "--log", log_path, "--output", str(tmp_path / "out")]
    )
    assert (
        hourly_404_table(spark, str(tmp_path / "out")).read().first().not_found_share
        == 0.5
    )


@pytest.mark.parametrize(
    ("fit", "score", "options"),
    [
        ("store-onehot-model", "score-by-onehot-model", []),
        ("converge-hashed-model", "score-by-hashed-model", ["--buckets", "1000"]),
    ],
)
def test_saved_click_model_scores_new_file(spark, tmp_path, fit, score, options):
    train_path = write_text(tmp_path / "known", ["1,shoes", "0,taxes"] * 30)
    model_dir = str(tmp_path / "model")
    test_path = write_text(tmp_path / "new", ["0,shoes", "0,taxes", "0,unheard of"])
    cli.main([fit, "--ads", train_path, "--output", model_dir, *options])
    cli.main(
        [
            score,
            "--ads",
            test_path,
            "--model-folder",
            model_dir,
            "--output",
            str(tmp_path),
        ]
    )
    probabilities = dict(
        collect_tuples(
            read_table(spark, str(tmp_path), "click_scores").select(
                "line_id", "probability"
            )
        )
    )
    assert probabilities[1] > 0.9 > probabilities[3] > 0.1 > probabilities[2]


def test_saved_factors_score_new_file(spark, tmp_path):
    train_path = write_text(tmp_path / "known", ["1::2::4"] * 20)
    test_path = write_text(tmp_path / "new", ["1::2::1", "9::2::1"])
    cli.main(
        [
            "store-factors",
            "--ratings",
            train_path,
            "--output",
            str(tmp_path),
            "--l2",
            "1e-9",
            "--iterations",
            "1",
        ]
    )
    cli.main(
        [
            "predict-ratings",
            "--ratings",
            test_path,
            "--model-folder",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    assert collect_tuples(read_table(spark, str(tmp_path), "predictions")) == [
        (1, 1, 2, 1.0, pytest.approx(4))
    ]


def test_year_models_support_custom_feature_count(spark, tmp_path):
    songs_path = write_text(
        tmp_path / "songs", [f"{1950 + k},{k / 60},{k % 2}" for k in range(60)]
    )
    options = ["--songs", songs_path, "--output", str(tmp_path), "--features", "2"]
    cli.main(["compare-year-models", *options])
    assert (
        read_table(spark, str(tmp_path), "weights").filter("model = 'ridge'").count()
        == 3
    )
    cli.main(["store-interaction-model", *options])
    cli.main(
        [
            "score-songs",
            "--songs",
            songs_path,
            "--model-folder",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    mae_df = read_table(spark, str(tmp_path), "predicted_years").selectExpr(
        "avg(abs(predicted_year - release_year))"
    )
    assert mae_df.first()[0] < 3


def test_activity_maps_support_custom_length_period_and_components(spark, tmp_path):
    lines = [
        samples.make_pixel_line(x, 0, [100.0 + x * t * t % 17 for t in range(20)])
        for x in range(30)
    ]
    options = ["--samples", "20", "--period", "5", "--components", "4"]
    cli.main(
        [
            "map-activity",
            "--pixels",
            write_text(tmp_path / "pixels", lines),
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    assert (
        read_table(spark, str(tmp_path), "maps").filter("score4 IS NOT NULL").count()
        == 3 * 30
    )
    assert read_table(spark, str(tmp_path), "components").count() == 4 * (20 + 5 + 4)
