"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
import struct
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from farelake.llm.tokenizing import resolve_tokenizer_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "kept",
    "row",
    "content",
    "count",
    "cell",
    "words",
    "lines",
    "ids",
    "start",
    "node",
    "topic",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from seeded random pseudo-words, with little repetition."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers null and duplicate IDs, a duplicate row, null/empty/blank/very long text, and null metadata.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (None, generate_text(1, 30), "en", "web"),
    (None, generate_text(2, 30), None, "web"),
    (4, generate_text(3, 30), "en", "web"),
    (4, generate_text(3, 30), "en", "web"),
    (4, generate_text(4, 30), "de", "books"),
    (5, generate_text(5, 60_000), "en", "books"),
    (-6, "Ünï\xa0cödé 😀 İ K\x00 one", "fr", "web"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples and add CONFLICTING_COLUMNS."""
    records = [
        {"lang": "en", "source": "web"} | dict(zip(SCHEMA.names, row)) for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def read_table(folder: Path, table: str = "documents") -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def run_duckdb_query(folder: Path, query: str) -> Counter:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return Counter(conn.sql(query).fetchall())


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize_whole_texts(
    vocabulary: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
