"""Small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import DOCUMENTS
from tests.support import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo wu zan dre pol".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "É é ß İ     😀 日本語",
    "nul\x00byte x",
    "1234 ?!",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row precedence choice node count kept score size words shingles start spans group fences n_words label "
    "source_size target taken block slice number key triggers coverage item_id license template band"
).split()


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark,
    texts: list,
    ids: list | None = None,
    langs: list | None = None,
    sources: list | None = None,
):
    """Build a two-partition documents DataFrame from ``texts``, numbered from 0 unless ``ids`` are given."""
    columns = (
        ids or range(len(texts)),
        texts,
        langs or [None] * len(texts),
        sources or [None] * len(texts),
    )
    rows = [
        (*row, None if row[1] is None else len(row[1]))
        for row in zip(*columns, strict=True)
    ]
    return make_df(spark, DOCUMENTS.schema, rows).repartition(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def index_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
