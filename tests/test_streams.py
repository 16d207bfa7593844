"""Test streaming queries with multiple micro-batches, out-of-order data, restarts and batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyforge.plans import ingest_sql
from tallyforge.plans.clicks import store_onehot_model
from tallyforge.sources.formats import get_valid_rows, get_rejected_rows
from tallyforge.sources.tables import read_table
from tallyforge.streaming import movies, products, results_sql, weblog
from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    name_of,
    collect_tuples,
    write_data_dir,
    write_text,
)


def run_stream_with_simulated_crash(
    table_file: str, tmp_path: Path, start_stream
) -> str:
    """Stream a table as three randomly split files, simulating a crash in the second batch and then restarting."""
    table = pq.read_table(table_file)
    input_dir = tmp_path / "inbox.parquet"
    output_dir = tmp_path / "out"
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    input_dir.mkdir()
    for file_index in (0, 1):
        pq.write_table(
            table.take(shuffled_indices[file_index::3]),
            input_dir / f"{file_index}.parquet",
        )
    start_stream(str(input_dir), str(output_dir), files_per_batch=1).awaitTermination()

    # Deleting the commit log entry makes Spark replay the last batch even though its output is already written.
    commit_files = list(output_dir.glob("_checkpoints/*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    pq.write_table(table.take(shuffled_indices[2::3]), input_dir / "2.parquet")
    start_stream(str(input_dir), str(output_dir), files_per_batch=1).awaitTermination()
    return str(output_dir)


@pytest.mark.parametrize(
    ("follow", "table", "sql"),
    [
        (weblog.follow_daily_hosts, weblog.daily_hosts_table, results_sql.DAILY_HOSTS),
        (weblog.follow_hourly_404, weblog.hourly_404_table, results_sql.CLOCK_HOUR_404),
    ],
    ids=name_of,
)
def test_log_aggregates(spark, odd_data, tmp_path, follow, table, sql):
    output_dir = run_stream_with_simulated_crash(
        f"{odd_data}/access_log.parquet",
        tmp_path,
        lambda *args, **kwargs: follow(spark, *args, **kwargs),
    )
    assert_matches_sql(
        table(spark, output_dir).read().drop("last_batch"), odd_data, sql
    )


def test_writes_log_lines_exactly_once(spark, odd_data, tmp_path):
    def start_stream(input_dir, output_dir, **options):
        return weblog.follow_requests(spark, input_dir, output_dir, **options)

    requests_df = weblog.get_requests_table(
        spark,
        run_stream_with_simulated_crash(
            f"{odd_data}/access_log.parquet", tmp_path, start_stream
        ),
    ).read()
    assert_matches_sql(
        get_valid_rows(requests_df).drop("server", "log_date"),
        odd_data,
        ingest_sql.TYPED_REQUESTS,
    )
    assert_rows_equal(
        get_rejected_rows(requests_df).select("line"),
        [(line,) for line in samples.MALFORMED_LOG_LINES],
    )


def test_movie_stats(spark, odd_data, tmp_path):
    def start_stream(input_dir, output_dir, **options):
        return movies.follow_movie_stats(
            spark, input_dir, f"{odd_data}/movie_lines.parquet", output_dir, **options
        )

    output_dir = run_stream_with_simulated_crash(
        f"{odd_data}/rating_lines.parquet", tmp_path, start_stream
    )
    assert_matches_sql(
        movies.get_movie_stats_table(spark, output_dir).read(),
        odd_data,
        results_sql.RATED_MOVIES,
    )


def test_product_matches(spark, odd_data, tmp_path):
    def start_stream(input_dir, output_dir, **options):
        shop_path = f"{odd_data}/shop_catalog.parquet"
        stop_words_path = f"{odd_data}/stop_words.parquet"
        return products.follow_matches(
            spark, shop_path, input_dir, stop_words_path, output_dir, **options
        )

    output_dir = run_stream_with_simulated_crash(
        f"{odd_data}/feed_catalog.parquet", tmp_path, start_stream
    )
    assert_matches_sql(
        read_table(spark, output_dir, "matches"),
        odd_data,
        results_sql.BEST_SHOP_MATCHES,
    )


def test_text_stream_assigns_increasing_line_ids_and_server_from_path(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_text(
        tmp_path / "logs" / "web1" / "z.log",
        [samples.make_log_line(host="first"), "broken"],
    )
    query = weblog.follow_requests(
        spark, f"{tmp_path}/logs/*", output_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_text(tmp_path / "web2" / "a.log", [samples.make_log_line(host="second")])
        (tmp_path / "web2").rename(tmp_path / "logs" / "web2")
        query.processAllAvailable()
    finally:
        query.stop()
    requests_df = weblog.get_requests_table(spark, output_dir).read().orderBy("line_id")
    assert collect_tuples(requests_df.select("server", "status")) == [
        ("web1", "valid"),
        ("web1", "rejected"),
        ("web2", "valid"),
    ]


def test_later_text_file_overwrites_match_regardless_of_file_name(spark, tmp_path):
    shop_path = write_text(tmp_path / "shop.csv", ["s1,kettle,,,", "s2,lamp,,,"])
    stop_words_path = write_text(tmp_path / "stop.txt", [])
    output_dir = str(tmp_path / "out")
    for name, lines in (
        ("z.csv", ["f1,kettle,,,", "f2,sofa,,,"]),
        ("a.csv", ["id,name,,,", "f1,lamp,,,"]),
    ):
        write_text(tmp_path / "feed" / name, lines)
        products.follow_matches(
            spark, shop_path, str(tmp_path / "feed"), stop_words_path, output_dir
        ).awaitTermination()
    assert_rows_equal(
        products.get_matches_table(spark, output_dir).read().drop("line_id"),
        [("f1", "s2", 1.0), ("f2", None, 0.0)],
    )


def test_daily_hosts_uses_rocksdb_and_handles_initially_empty_directory(
    spark, tmp_path
):
    input_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for hosts, expected in (("", []), ("aab", [(3, 2)]), ("bc", [(5, 3)])):
        if hosts:
            write_text(
                input_dir / f"{hosts}.log",
                [samples.make_log_line(host=host) for host in hosts],
            )
        query = weblog.follow_daily_hosts(spark, str(input_dir), output_dir)
        query.awaitTermination()
        assert_rows_equal(
            weblog.daily_hosts_table(spark, output_dir)
            .read()
            .select("requests", "hosts"),
            expected,
        )
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


@pytest.mark.parametrize("pattern", ["", "/server=*"])
def test_reads_input_partitioned_by_server(spark, odd_data, tmp_path, pattern):
    source_df = spark.read.parquet(f"{odd_data}/access_log.parquet")
    output_dir = str(tmp_path / "out")
    source_df.write.partitionBy("server").parquet(str(tmp_path / "logs"))
    weblog.follow_requests(
        spark, f"{tmp_path}/logs{pattern}", output_dir
    ).awaitTermination()
    requests_df = read_table(spark, output_dir, "requests")
    assert_rows_equal(
        requests_df.select("line_id", "server"),
        collect_tuples(source_df.select("line_id", "server")),
    )
    assert_matches_sql(
        get_valid_rows(requests_df).drop("server", "log_date"),
        odd_data,
        ingest_sql.TYPED_REQUESTS,
    )


def test_total_bytes_can_exceed_64_bits(spark, tmp_path):
    size = 10**18 - 1
    totals_df = weblog.stream_log_ingest(
        spark,
        write_data_dir(tmp_path, access_log=[samples.make_log_line(size=size)] * 33),
    )
    assert totals_df.dtypes[-1] == ("total_bytes", "decimal(38,0)")
    assert_rows_equal(totals_df, [(f"web{k}", 11, 0, 11 * size) for k in range(3)])
