"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunelake.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "two words",
    "\x00\x00 nul \x00",
    "It's  we'll\n\n'tis ''s 'S I'd've ' 'r'l",
    "Ünïcödé ÉCOLE straße İ 日本語のテキスト 😀👩‍👩‍👧 ½²٣",
    "wide   spaces　　here\x85\x1c ",
    "a▁b ▁ ▁▁ <s></s><unk><0x41>",
    "x <|endoftext|><|endoftext|> y<|endoftext|>'s <|endof",
    "text|> trailing   ",
    "ab" * 3000,
]

# Names the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block owner bytes document row identity others copy fingerprint key source_key size shard epoch place "
    "n_tokens n_bytes kept removed score label metadata ids seed start hash vector odd.name"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go ku la mé ni ö pu ra se ti vo wu zy".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, a duplicate row, and duplicate, negative, large and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, random_text(1, 200_000)),
        *[(101, random_text(2, 40))] * 2,
        (101, random_text(3, 40)),
        (-7, random_text(2, 40)),
        (1 << 62, random_text(3, 60)),
        (None, random_text(3, 50)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], columns: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_local_df(spark, rows, columns).repartition(3)
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def sample_folder(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def sample_rows(
    scale_factor: str,
    table_name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    arrow_table = pq.read_table(
        os.path.join(sample_folder(scale_factor), f"{table_name}.parquet")
    )
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def write_archive(df: DataFrame, output_dir, table_name: str = "documents") -> str:
    df.write.parquet(f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


def get_query_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
