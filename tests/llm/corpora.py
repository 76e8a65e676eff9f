"""Small synthetic corpora and helpers for comparing results."""

import random
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import collect_rows

Texts = Mapping[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\0 \0",
    "É é x y\x1cz 😀",
    "x" * 5_000,
    "a " * 3_000,
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def corpus(spark: SparkSession, texts: Texts) -> DataFrame:
    return table(spark, texts.items(), "doc_id long, text string")


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Key the texts by unique random IDs, sampled from a pool that includes negative and very large values."""
    texts = list(texts)
    ids = random.Random(seed).sample(
        [*range(-20, len(texts)), *range(1 << 60, (1 << 60) + 5)], len(texts)
    )
    return dict(zip(ids, texts))


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    word_ids = rng.choices(range(vocab_size), k=num_words)
    return [
        f"{'wWé'[word_id % 3]}{word_id}{'long' * (word_id % 7 // 6 * 5)}"
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), 10**6
        )
    return words


def generate_overlapping_docs(
    seed: int, num_docs: int, max_span_words: int, vocab_size: int = 5_000
) -> list[list[str]]:
    """Generate word lists that mix random words with spans copied from a few sources and from each other."""
    rng = random.Random(seed)
    docs = [generate_words(rng, max_span_words, vocab_size) for _ in range(3)]
    while len(docs) < num_docs:
        source = rng.choice(docs[:3] + docs[-2:])
        start = rng.randrange(len(source))
        span = source[start : start + rng.randint(1, max_span_words)]
        filler = [
            generate_words(rng, rng.choice([0, 3, max_span_words // 3]), vocab_size)
            for _ in range(2)
        ]
        variants = [filler[0] + span + filler[1]] * 3 + [
            source,
            span * 3,
            apply_random_edits(rng, source * 2, 2) + span,
        ]
        docs.append(rng.choice(variants))
    return docs


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, object]:
    """Map each doc_id to its column value, or to a tuple for multiple columns. Assert that doc_id is unique."""
    rows = collect_rows(df)
    by_doc_id = {
        row["doc_id"]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }
    assert len(by_doc_id) == len(rows)
    return by_doc_id


def run_checks_concurrently(*checks: Callable[[], object]) -> list:
    """Run independent checks in threads, since Spark's overhead dominates the runtime on small inputs."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(lambda check: check(), checks))
