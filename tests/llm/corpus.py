"""Small test corpora and shared helpers. All texts are synthetic."""

import os
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "tag",
        "words",
        "start",
        "size",
        "count",
        "anchors",
        "digest",
        "kept",
        "place",
        "content",
    ),
    *(
        "verdict",
        "document",
        "hashes",
        "item",
        "label",
        "n_tokens",
        "ids",
        "c0",
        "with.dot",
    ),
)

_SYLLABLES = "ka lo mi ren tu sha vé or ži ne pa ß qu el do an".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words from a vocabulary large enough that texts with different seeds share no phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS: Rows = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-2, "one"),
    (
        -1,
        "Žluťoučký 😀 KŮŇ\u00a0don't\u2003 stop,  now.\x00\n\n<|endoftext|> e\u0301 12.5",
    ),
    (None, generate_text(901, 60)),
    (None, None),
    *[(900, generate_text(902, 60))] * 2,
    (901, generate_text(903, 50)),
    (901, generate_text(904, 90)),
    (2**62, generate_text(905, 40_000)),
]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`, plus columns that clash with internal names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return with_clashing_columns(spark, columns)


def with_clashing_columns(
    spark: SparkSession, columns: dict[str, pa.Array]
) -> DataFrame:
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array([name if i else None] * n_rows, pa.string())
        for i, name in enumerate(CLASHING_COLUMN_NAMES)
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", get_executed_plan(df)
    )
