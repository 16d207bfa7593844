"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.runtime import create_df_from_rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """row id version key group node component weight count tile blob place rule rank words index origin draw
    block epoch position n_tokens n_words N_Shingles token_ids findings licences score kept shard _salt a.b""".split()

SYLLABLES = {
    "north": "sk tr ulf ing hav bor sten vik".split(),
    "south": "la mi ño ra que so dé ca".split(),
    "east": "до ра ми ко на ве ст ль".split(),
}


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words whose sequence does not overlap with that of other seeds."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(original_words: Sequence[str], num_edits: int, seed: int) -> str:
    edited_words = list(original_words)
    rng = random.Random(seed)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return " ".join(edited_words)


def generate_language_text(language: str, seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    )


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df_from_rows(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_table(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write one Parquet table to ``data_dir`` and return the directory path. Omitted trailing columns are null."""
    schema = SCHEMAS[table_name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
