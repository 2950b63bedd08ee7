"""Small test corpora. All words, insults and obfuscations in these tests are synthetic."""

import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "an be co da el fi go hu in jo ka lu me no or pa ri so tu ve".split()

# Edge cases: null, empty, whitespace, one character, non-ASCII, a very long word and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  Straße İstanbul\N{NO-BREAK SPACE}日本語 🙂\x00 it's <|endoftext|>'ll\n\n end ",
    "z" * 3000,
    " ".join(f"w{i % 9973}" for i in range(200_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score label key row node group term n start kept text_hash seed draw rule risk".split()


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def text(seed, n_words=60):
    return " ".join(random_words(seed, n_words))


def table(spark, schema, rows, n_partitions=3):
    """Build a repartitioned DataFrame with extra columns that expose column name collisions."""
    extra_columns = [
        name
        for name in CONFLICTING_COLUMNS
        if name not in schema.replace(",", " ").split()
    ]
    df = spark.createDataFrame(list(rows), schema).repartition(n_partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def documents(spark, rows, n_partitions=3):
    return table(spark, "doc_id long, text string", rows, n_partitions)


def edge_case_rows():
    """Return the edge-case texts, a null ID, a duplicate row, and an ID with two different texts."""
    id_edge_cases = [
        (None, text(1)),
        (100, text(2)),
        (100, text(2)),
        (101, text(3)),
        (101, text(4)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *id_edge_cases]


def strings(*texts):
    return pa.array(texts, pa.string())


@cache
def column(data_dir, name, values, key="doc_id"):
    columns = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
    return dict(zip(columns[key], columns[values], strict=True))


def held_out_error_rates(predictions, labels):
    """Return the false positive and false negative rates on the held-out documents."""
    eval_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    errors_by_label = (
        [row.predicted != y for row in eval_rows if labels[row.doc_id] == y]
        for y in (0, 1)
    )
    return [sum(flags) / len(flags) for flags in errors_by_label]
