"""Synthetic test documents, including deliberate edge cases."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\n\v\f\r ",
        "one",
        "One TWO",
        "one  two\n",
        "a\x00b\x1cc\x85d\xa0e f　g",
    ),
    *(
        "it's 'll don't. 12,345.6!?  x",
        "é ́é ΟΔΟΣ İ ß",
        "手机 \U0001f600\U0001f600 ～",
        "<|endoftext|> a",
    ),
    *("?!...", "a" * 1000, "ab " * 700, " " * 500 + "x", "end\n\nof\r\n line \n"),
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "id version start end row spans kept shard slot label home tile score position ids length offset".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ré su tö ne da vi ñu".split()
    vocabulary = [*"the of and a in".split(), *[None] * 12]
    return " ".join(
        rng.choice(vocabulary) or "".join(rng.choices(syllables, k=3))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def repetitive_texts() -> dict[int, str | None]:
    """Return edge cases, exact and near duplicates, and texts sharing a passage (about a third), with random IDs."""
    passage = generate_text(1, 90)
    original = generate_text(2, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 30_000),
        f"{generate_text(4, 80)} x {generate_text(4, 80)}",
        *[generate_text(5, 100)] * 3,
    ]
    texts += [replace_random_words(original, seed, seed % 5) for seed in range(30)]
    texts += [
        f"{generate_text(seed, seed % 40)} {passage}\n{generate_text(-seed - 999, seed % 7 * 9)}"
        for seed in range(100, 130)
    ]
    return dict(zip(random.Random(0).sample(range(-40, 4000), len(texts)), texts))


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame with three partitions and extra columns that expose name collisions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs_df.repartition(3, "doc_id").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def load_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
