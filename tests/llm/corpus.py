"""Small test corpora. All texts defined here are synthetic, including the deliberately malformed ones."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import data_folder, table

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "node",
    "ids",
    "n_tokens",
    "length",
    "leader",
    "kept",
    "bucket",
    "_index",
    "score",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "Two  Words ",
    "ÉTÉ İstanbul ΟΔΟΣ é 한 ạ́̕ ﬁ",
    "東京都に行きました。　次は 京都  です😀😀 👩‍👩‍👧",
    "it's they'll ''s 's <|endoftext|>\n <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "nul\x00byte \x1c\x1d sep\x85next line\r\n\r\nend\n",
]


def documents(rows) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(table("doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def make_edge_case_rows(texts=()) -> list[tuple]:
    """Return rows for the edge-case texts and ``texts``, plus a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], "another text under a used id"),
        (None, rows[-1][1]),
    ]


def read_stored_rows(
    *columns: str, size: str = "sf0.001", name: str = "documents"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_folder(size)}/{name}.parquet",
        columns=list(columns or ("doc_id", "text")),
    )
    return list(zip(*arrow_table.to_pydict().values()))


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "é",
        "sha",
        "vo",
        "n",
        "qui",
        "ber",
        "a",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
