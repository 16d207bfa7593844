"""Test parsers, line numbering and load jobs."""

import gzip
import random
import re
import time
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallyforge.operators.audit import RejectedLinesError, audit_lines
from tallyforge.plans import ingest, ingest_sql, weblog
from tallyforge.runtime import get_shared_dir
from tallyforge.settings import INPUT_FORMAT_KEY
from tallyforge.sources import formats
from tallyforge.sources.formats import get_valid_rows
from tallyforge.sources.lines import read_lines, read_words
from tallyforge.sources.tables import read_table
from tests import samples
from tests.samples import make_log_line
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_lines_df,
    get_executed_plan,
    recorded_work,
    session_settings,
    read_table_lines,
    collect_tuples,
    write_data_dir,
    write_text,
)


def request_in(line: str | None) -> tuple | None:
    """Parse a log line into typed fields using the reference regex and datetime, or return None if it is invalid."""
    match = re.match(ingest_sql.LOG_LINE_PATTERN, line or "", re.ASCII)
    if (
        not match
        or not re.fullmatch(ingest_sql.LOG_TIME_PATTERN, match[4])
        or not re.fullmatch("[0-9]{1,18}|-", match[9])
    ):
        return None
    try:
        timestamp = datetime.strptime(match[4][:20], "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None
    return (
        *match.groups()[:3],
        timestamp,
        *match.groups()[4:7],
        int(match[8]),
        int(match[9].replace("-", "0")),
    )


def generate_corrupted_lines(
    seed_lines: list[str], fragments: list[str], count: int
) -> list[str]:
    """Fuzz the seed lines by inserting or substituting up to three fragments at random positions."""
    rng, results = random.Random(11), []
    for _ in range(count):
        line = rng.choice(seed_lines)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = line[:pos] + rng.choice(fragments) + line[pos + rng.randrange(3) :]
        results.append(line)
    return results


def test_log_parser_accepts_edge_cases_and_rejects_malformed_lines(spark):
    for lines, status in (
        (samples.EDGE_CASE_LOG_LINES, "valid"),
        (samples.MALFORMED_LOG_LINES, "rejected"),
    ):
        parsed_df = formats.parse_requests(create_lines_df(spark, lines))
        assert [
            row.line
            for row in parsed_df.select("line", "status").collect()
            if row.status != status
        ] == []


@pytest.mark.parametrize("ansi", [True, False])
def test_log_parser_matches_reference_regex(spark, ansi):
    seed_lines = [
        make_log_line(request="GET /a B"),
        make_log_line(request="GET /a", size='5 "x" 404 7'),
        make_log_line(size="-"),
    ]
    fragments = [
        "",
        " ",
        "\t",
        '"',
        '" 200 1',
        "0",
        "9",
        "-",
        "]",
        "é",
        "\U0001f600",
        " ",
    ]
    lines = generate_corrupted_lines(seed_lines, fragments, 30_000)
    expected = [
        (line_id, *fields)
        for line_id, fields in enumerate(map(request_in, lines), start=1)
        if fields
    ]
    assert 5000 < len(expected) < 25_000
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            get_valid_rows(formats.parse_requests(create_lines_df(spark, lines))),
            expected,
        )


def test_other_parsers_match_sql_on_corrupted_lines(spark, tmp_path):
    fragments = [
        "",
        " ",
        "\t",
        '"',
        '""',
        ",",
        ":",
        "::",
        ".",
        "e",
        "-",
        "0",
        "\u00e9",
        "\u2028",
        "id",
    ]
    data_dir = write_data_dir(
        tmp_path,
        song_lines=generate_corrupted_lines(["2001" + ",0.5" * 12], fragments, 3000),
        ad_lines=generate_corrupted_lines(["1\ta,b", "0,"], fragments, 3000),
        rating_lines=generate_corrupted_lines(
            ["12::34::4.5::99", "1::2::3"], fragments, 3000
        ),
        movie_lines=generate_corrupted_lines(
            [f"{k}::A: b::c" for k in range(2000)], fragments, 3000
        ),
        shop_catalog=generate_corrupted_lines(
            [f'"{k}",a,"b ""c"", d",,1' for k in range(2000)], fragments, 3000
        ),
        gold_lines=generate_corrupted_lines(
            [f'"{k}",b' for k in range(2000)], fragments, 3000
        ),
        pixel_lines=generate_corrupted_lines(
            [samples.make_pixel_line(1, 2, [10.5] * 240)], fragments, 500
        ),
    )
    for query, sql in [
        (ingest.ingest_audit, ingest_sql.LINE_AUDIT),
        (ingest.song_ingest, ingest_sql.TYPED_SONGS),
        (ingest.ad_ingest, ingest_sql.TYPED_ADS),
        (ingest.rating_ingest, ingest_sql.TYPED_RATINGS),
        (ingest.movie_ingest, ingest_sql.CURRENT_MOVIES),
        (ingest.catalog_ingest, ingest_sql.CURRENT_RECORDS),
        (ingest.gold_pair_ingest, ingest_sql.CHECKED_GOLD_PAIRS),
        (ingest.pixel_ingest, ingest_sql.TYPED_SERIES),
    ]:
        assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_long_lines_do_not_hang_or_overflow_stack(spark):
    start_time = time.monotonic()
    truncated_lines = [
        make_log_line(request=f"GET /{filler * 500_000} x")[:-12]
        for filler in ("a", " ", '"')
    ]
    assert (
        get_valid_rows(
            formats.parse_requests(create_lines_df(spark, truncated_lines))
        ).count()
        == 0
    )
    listing = 'p1,"' + 'a""' * 200_000 + '",,,'
    assert (
        get_valid_rows(formats.parse_listings(create_lines_df(spark, [listing])))
        .first()
        .record_text
        == 'a"' * 200_000 + "  "
    )
    assert time.monotonic() - start_time < 60


def test_report_evaluates_regex_once_and_prunes_columns(spark, odd_data):
    requests_df = get_valid_rows(
        formats.parse_requests(read_lines(spark, f"{odd_data}/access_log.parquet"))
    )
    plan = get_executed_plan(
        requests_df.filter("response_code = 404").groupBy("host").count()
    )
    assert plan.count("regexp_") + plan.count("RLIKE") == 1
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("fixed_splits", [{}, {"spark.sql.files.minPartitionNum": 3}])
@pytest.mark.parametrize("split_bytes", [300, 2**27])
def test_line_ids_are_sequential_across_files_and_splits(
    spark, tmp_path, split_bytes, fixed_splits
):
    lines = [f"line {k}" if k % 50 else "" for k in range(1, 301)]
    write_text(tmp_path / "a.txt", lines[:20])
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[20:60]).encode())
    )
    write_text(tmp_path / "c.txt", [])
    write_text(tmp_path / "d.txt", lines[60:])
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }
    with session_settings(spark, split_conf | fixed_splits):
        assert_rows_equal(read_lines(spark, str(tmp_path)), enumerate(lines, start=1))


def test_detects_parquet_directory_without_extension(spark, tmp_path):
    create_lines_df(spark, ["a", None]).write.parquet(str(tmp_path / "lines"))
    assert_rows_equal(read_lines(spark, str(tmp_path / "lines")), [(1, "a"), (2, None)])


@pytest.mark.parametrize(
    "folders", [("day=1/server=a", "day=2/server=b"), ("2020/01", "2020/02")]
)
@pytest.mark.parametrize("pattern", ["", "/*", "/*/*/*"])
def test_detects_nested_parquet_files_with_any_name(spark, tmp_path, folders, pattern):
    (tmp_path / "_SUCCESS").write_text("done")
    for line_id, folder in enumerate(folders):
        (tmp_path / folder).mkdir(parents=True)
        pq.write_table(
            pa.table({"line_id": [line_id], "line": [folder]}),
            tmp_path / folder / "000000_0",
        )
    assert_rows_equal(read_lines(spark, f"{tmp_path}{pattern}"), enumerate(folders))


def test_rejects_parquet_when_input_format_is_text(spark, tmp_path):
    create_lines_df(spark, ["a"]).write.parquet(str(tmp_path / "lines"))
    with session_settings(spark, {INPUT_FORMAT_KEY: "text"}), pytest.raises(
        SparkRuntimeException, match="Parquet file"
    ):
        read_lines(spark, str(tmp_path / "lines")).collect()


def test_line_numbering_does_not_copy_input(spark, tmp_path):
    rng = random.Random(0)
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    log_path = write_text(
        tmp_path / "log", (rng.randbytes(100).hex() for _ in range(2000))
    )
    paths_before = set(shared_dir.rglob("*"))
    lines_df = read_lines(spark, log_path)
    assert lines_df.selectExpr("max(line_id)", "sum(length(line))").first() == (
        2000,
        400_000,
    )
    assert (
        sum(
            path.stat().st_size
            for path in set(shared_dir.rglob("part-*")) - paths_before
        )
        < 10_000
    )


def test_audit_does_not_shuffle_rejected_lines(spark, tmp_path):
    rng = random.Random(0)
    lines = [rng.randbytes(8).hex() for _ in range(12_000)]
    log_path = write_text(tmp_path / "log", lines)
    with recorded_work(spark) as metrics:
        audit_tables = audit_lines(
            {"log": formats.parse_requests(read_lines(spark, log_path))}
        ).tables()
        report_tables = weblog.report_traffic(spark, log_path, str(tmp_path / "out"))
    assert metrics.shuffled_bytes < 20_000
    for tables, reject_limit in ((audit_tables, 10), (report_tables, 20)):
        assert_rows_equal(
            tables["first_rejects"].drop("table_name"),
            enumerate(lines[:reject_limit], start=1),
        )
        assert tables["audit"].first().rejected_lines == len(lines)


def test_reads_stop_words_verbatim(spark, tmp_path):
    words = ["the", "The", "old ", ""]
    assert_rows_equal(
        read_words(spark, write_text(tmp_path / "stop.txt", words)),
        [(word,) for word in words],
    )


def test_load_is_idempotent_and_accounts_for_every_line(spark, odd_data, tmp_path):
    lines = read_table_lines(odd_data, "access_log")
    output_dir = str(tmp_path / "out")
    log_path = write_text(tmp_path / "access.log", lines)
    ingest.load_requests(spark, log_path, output_dir)
    tables = ingest.load_requests(spark, log_path, output_dir)
    assert_rows_equal(
        tables["quarantine"],
        [
            (line_id, line)
            for line_id, line in enumerate(lines, start=1)
            if not request_in(line)
        ],
    )
    stored_tables = {
        name: read_table(spark, output_dir, name) for name in ("requests", "quarantine")
    }
    for name, df in stored_tables.items():
        assert_rows_equal(df, collect_tuples(tables[name]))
    assert sorted(
        row.line_id for df in stored_tables.values() for row in df.collect()
    ) == list(range(1, len(lines) + 1))
    assert list(tmp_path.glob("out/requests/*/status=valid/log_date=1995-07-31"))


def test_strict_load_allows_header_but_fails_on_rejected_line(spark, tmp_path):
    valid_path = write_text(
        tmp_path / "clean.csv",
        ["id,title,description,manufacturer,price", "p1,a,b,c,1"],
    )
    malformed_path = write_text(tmp_path / "broken.csv", ["p1,a,b,c,1", "p2,a"])
    assert (
        ingest.load_catalogs(
            spark, valid_path, valid_path, str(tmp_path / "good"), strict=True
        )["records"].count()
        == 2
    )
    with pytest.raises(RejectedLinesError, match="Line 2 .* 'p2,a'"):
        ingest.load_catalogs(
            spark, valid_path, malformed_path, str(tmp_path / "bad"), strict=True
        )
    assert not (tmp_path / "bad" / "records").exists()


def test_append_is_idempotent_per_delivery(spark, tmp_path):
    ratings_path = write_text(tmp_path / "new.dat", ["1::2::3", "1::2::3", "broken"])
    output_dir = str(tmp_path / "out")
    for delivery_id, added_count, total_count in [
        ("monday", 2, 2),
        ("monday", 0, 2),
        ("tuesday", 2, 4),
    ]:
        tables = ingest.append_ratings(spark, ratings_path, output_dir, delivery_id)
        assert_rows_equal(
            tables["last_delivery"].select("delivery", "added", "first_rejects"),
            [(delivery_id, added_count, [3])],
        )
        assert tables["training_ratings"].count() == total_count


@pytest.mark.parametrize(("row_group_size", "is_spread"), [(10**6, True), (100, False)])
def test_repartitions_only_tables_with_too_few_row_groups(
    spark, tmp_path, row_group_size, is_spread
):
    rng = random.Random(0)
    num_rows = 5000 * spark.sparkContext.defaultParallelism
    table = pa.table(
        {
            "line_id": range(num_rows),
            "line": [rng.randbytes(500).hex() for _ in range(num_rows)],
        }
    )
    pq.write_table(
        table,
        tmp_path / "lines.parquet",
        row_group_size=row_group_size,
        compression="none",
    )
    assert (
        "Exchange"
        in get_executed_plan(read_lines(spark, str(tmp_path / "lines.parquet")))
    ) == is_spread
