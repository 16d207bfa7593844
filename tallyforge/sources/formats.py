"""Parsers for the supported line formats.

Every parser preserves all input rows and columns and adds a ``status`` column plus the format's typed columns,
which are meaningful only for valid rows. Malformed lines never raise an error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import with_pushdown_barrier

VALID = "valid"
HEADER = "header"
REJECTED = "rejected"

NUM_SONG_FEATURES = 12
NUM_SERIES_SAMPLES = 240
GOLD_HEADER = "shop_id"

INTEGER_PATTERN = r"[0-9]{1,18}+"
NUMBER_PATTERN = r"-?[0-9]{1,18}+(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]{1,2}+)?+"
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
RATING_ID_EXPRS = (
    "try_cast(substring_index(line, '::', 1) AS bigint) AS user_id",
    "try_cast(substring_index(substring_index(line, '::', 2), '::', -1) AS bigint) AS movie_id",
)

# Common Log Format: host ident user [time offset] "method endpoint protocol" code size.
# The lookahead limits the endpoint to two possible end positions, so a failing match backtracks in linear time.
MONTH_PATTERN = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
LOG_TIME_PATTERN = (
    rf"\d\d/(?:{MONTH_PATTERN})/(?!0000)\d{{4}}:\d\d:\d\d:[0-5]\d\s[+\-]\d{{4}}"
)
LOG_REQUEST_PATTERN = r'"\S+ \S+(?="?\s)\s*+\S*\s*"'
LOG_LINE_PATTERN = rf"^\S+ \S+ \S+ \[({LOG_TIME_PATTERN}\] {LOG_REQUEST_PATTERN} \d{{3}} (?:{INTEGER_PATTERN}|-))(?!\S)"


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``status`` and raw ``line`` columns."""
    return parsed_df.filter(F.col("status") == VALID).drop("status", "line")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") == REJECTED)


def nullify_valid_raw_lines(parsed_df: DataFrame) -> DataFrame:
    """Set the raw ``line`` to null for valid rows, so that their data is not stored twice."""
    return parsed_df.withColumn("line", F.when(F.col("status") != VALID, F.col("line")))


def _build_status_sql(valid_condition: str) -> str:
    return f"IF({valid_condition}, '{VALID}', '{REJECTED}')"


def _add_status_column(lines: DataFrame, pattern: str) -> DataFrame:
    return lines.withColumn(
        "status",
        with_pushdown_barrier(F.expr(_build_status_sql(f"line RLIKE r'{pattern}'"))),
    )


def prefilter_by_response_code(lines: DataFrame, response_code: int) -> DataFrame:
    """Filter to log lines that may have this response code. A substring search is much cheaper than parsing."""
    return lines.filter(F.col("line").contains(f'" {response_code:03d} '))


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse access log lines. Timestamps keep the logged wall-clock time, and a size of ``-`` becomes 0.

    A single regex match validates each line and extracts the entry, from the timestamp to the size. Columns are then
    extracted by position, so a report computes only the columns it reads.
    """
    timestamp_sql = f"""try_make_timestamp_ntz(
        int(substr(_entry, 8, 4)), (instr('{MONTH_PATTERN}', substr(_entry, 4, 3)) + 3) div 4, int(substr(_entry, 1, 2)),
        int(substr(_entry, 13, 2)), int(substr(_entry, 16, 2)), int(substr(_entry, 19, 2)))"""
    entries_df = lines.withColumn(
        "_entry", with_pushdown_barrier(F.regexp_extract("line", LOG_LINE_PATTERN, 1))
    )
    # The quoted request starts at position 30 of the entry; a quote and a space separate it from the code and size.
    extracted_df = entries_df.selectExpr(
        "*",
        "substr(_entry, 30, length(_entry) - length(substring_index(_entry, ' ', -2)) - 31) AS _request",
    ).withColumn(
        "date_time",
        with_pushdown_barrier(F.expr(f"IF(_entry != '', {timestamp_sql}, NULL)")),
    )
    return extracted_df.selectExpr(
        *lines.columns,
        _build_status_sql("date_time IS NOT NULL") + " AS status",
        "substring_index(line, ' ', 1) AS host",
        "substring_index(substring_index(line, ' ', 2), ' ', -1) AS client_identd",
        "substring_index(substring_index(line, ' ', 3), ' ', -1) AS user_id",
        "date_time",
        "substring_index(_request, ' ', 1) AS method",
        r"regexp_extract(_request, r'^\S+ (\S+)') AS endpoint",
        r"regexp_extract(_request, r'^\S+ \S+\s*(\S*)') AS protocol",
        "try_cast(substr(substring_index(_entry, ' ', -2), 1, 3) AS int) AS response_code",
        "coalesce(try_cast(nullif(substring_index(_entry, ' ', -1), '-') AS bigint), 0) AS content_size",
    )


def parse_songs(
    lines: DataFrame, features: int = NUM_SONG_FEATURES, labelled: bool = True
) -> DataFrame:
    """Parse comma-separated numbers: a ``release_year`` followed by exactly ``features`` values.

    If ``labelled`` is false, the year field is not validated.
    """
    year_pattern = NUMBER_PATTERN if labelled else "[^,]*+"
    validated_df = _add_status_column(
        lines, rf"^{year_pattern}(?:,{NUMBER_PATTERN}){{{features}}}+\z"
    )
    return validated_df.selectExpr(
        "*",
        "try_cast(substring_index(line, ',', 1) AS double) AS release_year",
        f"try_cast(slice(split(line, ','), 2, {features}) AS array<double>) AS features",
    )


def parse_ads(lines: DataFrame) -> DataFrame:
    """Parse a 0/1 click ``label`` followed by tab- or comma-separated categorical ``fields``, keeping empty ones."""
    return _add_status_column(lines, r"^[01][\t,]").selectExpr(
        "*",
        "int(startswith(line, '1')) AS label",
        r"split(replace(substr(line, 3), '\t', ','), ',') AS fields",
    )


def parse_unlabelled_ads(lines: DataFrame) -> DataFrame:
    """Parse ads for scoring, ignoring the label field. Rejected lines have empty ``fields``."""
    split_sql = r"split(replace(nvl(line, ''), '\t', ','), ',')"
    return _add_status_column(lines, r"[\t,]").selectExpr(
        "*", f"slice({split_sql}, 2, nvl(length(line), 0)) AS fields"
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user::movie::rating`` lines, ignoring any additional ``::``-delimited fields."""
    return _add_status_column(
        lines, rf"^{INTEGER_PATTERN}::{INTEGER_PATTERN}::{NUMBER_PATTERN}(?:::|\z)"
    ).selectExpr(
        "*",
        *RATING_ID_EXPRS,
        "try_cast(substring_index(substring_index(line, '::', 3), '::', -1) AS double) AS rating",
    )


def parse_rating_pairs(lines: DataFrame) -> DataFrame:
    """Parse ``user::movie`` pairs for scoring, ignoring any additional ``::``-delimited fields."""
    return _add_status_column(
        lines, rf"^{INTEGER_PATTERN}::{INTEGER_PATTERN}(?:::|\z)"
    ).selectExpr("*", *RATING_ID_EXPRS)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse ``movie::title`` lines, dropping any trailing genres."""
    return _add_status_column(lines, rf"^{INTEGER_PATTERN}::").selectExpr(
        "*",
        "try_cast(substring_index(line, '::', 1) AS bigint) AS movie_id",
        "get(split(line, '::', 3), 1) AS title",
    )


def parse_series(lines: DataFrame, samples: int = NUM_SERIES_SAMPLES) -> DataFrame:
    """Parse pixel coordinates ``x`` and ``y`` followed by exactly ``samples`` values, delimited by spaces or tabs."""
    pattern = rf"^[ \t]*+{INTEGER_PATTERN}[ \t]++{INTEGER_PATTERN}(?:[ \t]++{NUMBER_PATTERN}){{{samples}}}+[ \t]*+\z"
    split_sql = r"array_remove(split(replace(line, '\t', ' '), ' '), '') AS _items"
    split_df = _add_status_column(lines, pattern).selectExpr("*", split_sql)
    return split_df.selectExpr(
        *lines.columns,
        "status",
        "try_cast(get(_items, 0) AS bigint) AS x",
        "try_cast(get(_items, 1) AS bigint) AS y",
        f"try_cast(slice(_items, 3, {samples}) AS array<double>) AS samples",
    )


def _parse_csv(lines: DataFrame, width: int, required: int, header: str) -> DataFrame:
    """Add ``status`` and unquoted ``_cells``. Valid lines have ``width`` fields, the first ``required`` non-empty.

    Spark's CSV reader silently repairs stray quotes, so the syntax is validated with a regex instead.
    """
    line_pattern = rf"^{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{width - 1}}}\z"
    fields_sql = f"regexp_extract_all(concat(',', line), r',({CSV_FIELD_PATTERN})')"
    unquote_sql = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    cells_col = F.expr(
        f"IF(line RLIKE r'{line_pattern}', transform({fields_sql}, field -> {unquote_sql}), NULL)"
    )
    cells_df = lines.withColumn("_cells", with_pushdown_barrier(cells_col))
    status_sql = f"""CASE WHEN _cells IS NULL OR array_contains(slice(_cells, 1, {required}), '') THEN '{REJECTED}'
                      WHEN _cells[0] = '{header}' THEN '{HEADER}' ELSE '{VALID}' END"""
    return cells_df.withColumn("status", F.expr(status_sql))


def parse_listings(lines: DataFrame, detailed: bool = False) -> DataFrame:
    """Parse product CSV lines with id, title, description, manufacturer and price fields.

    ``record_text`` concatenates the title, description and manufacturer. ``detailed`` adds the raw ``title``,
    ``manufacturer`` and ``price`` columns.
    """
    columns = [
        "_cells[0] AS record_id",
        "array_join(slice(_cells, 2, 3), ' ') AS record_text",
    ]
    if detailed:
        columns += [
            "_cells[1] AS title",
            "_cells[3] AS manufacturer",
            "_cells[4] AS price",
        ]
    return _parse_csv(lines, width=5, required=1, header="id").selectExpr(
        *lines.columns, "status", *columns
    )


def parse_gold_pairs(lines: DataFrame, header: str = GOLD_HEADER) -> DataFrame:
    """Parse CSV pairs of ids for the same product. A line whose first field equals ``header`` is a header row."""
    return _parse_csv(lines, width=2, required=2, header=header).selectExpr(
        *lines.columns, "status", "_cells[0] AS shop_id", "_cells[1] AS feed_id"
    )
