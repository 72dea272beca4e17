"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus's Parquet tables. All
stages but the last filter rows and preserve the schema. The first stage drops null and empty texts, and the
second drops duplicate rows. Rows with a null id, source or language get no special handling.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.llm.exact_dedup import drop_exact_duplicates
from farelake.llm.jaccard import drop_near_duplicates
from farelake.llm.mixing import sample_mixture
from farelake.llm.quality_rules import drop_low_quality
from farelake.llm.queries import packing_layout, table
from farelake.sources.scratch import create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the per-language thresholds calibrated on the ``labels`` table."""
    return drop_low_quality(docs, table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Link near-duplicates by five-word shingle similarity and keep the smallest id per connected component."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, downweighting large sources, languages and topics."""
    return sample_mixture(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids, a position in a training sequence."""
    return packing_layout(docs, with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each output to Parquet and removing its scratch tables."""
    docs = table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
