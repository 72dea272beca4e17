"""Example queries that run each operator on a corpus's Parquet tables, given ``(spark, folder)``."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from farelake.llm import (
    chat,
    exact_dedup,
    importance,
    jaccard,
    line_dedup,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    token_files,
)
from farelake.llm.batches import Batches, slice_batches
from farelake.llm.markov import RandomnessModel
from farelake.llm.tokenizing import resolve_tokenizer_path
from farelake.sources.scratch import create_scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight, targeting documents labelled good, and whether it is sampled."""
    return importance.resample_by_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    ).drop("key")


def repeated_chunks_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document after removing multi-line chunks that appear earlier in the corpus."""
    cleaned_df = line_dedup.remove_repeated_chunks(table(spark, folder, "documents"))
    return cleaned_df.withColumn("n_removed_chunks", size("removed").cast("long")).drop(
        "removed"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the retained document."""
    groups_df = exact_dedup.find_exact_duplicates(table(spark, folder, "documents"))
    return groups_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's regex-matched secrets, plus a list of all detected spans."""
    docs = table(spark, folder, "documents")
    model = RandomnessModel.fit(
        secret_scan.extract_corpus_samples(docs).unionByName(
            secret_scan.generate_synthetic_samples(spark)
        )
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def packing_layout(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level tokens and return each piece's position and id checksum."""
    pieces_df = packing.split_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1
    )
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["ids"] if with_ids else []
    packed_df = packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).select(
            *metadata_cols, *token_cols
        )
    )
    return packed_df.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its calibrated sampling probability and whether it is sampled."""
    return mixing.mix_documents(table(spark, folder, "documents")).drop("key")


def chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and return sizes and digests of the turns and the text the loss mask selects."""
    parsed_df = formatted_df.withColumns(
        {
            "turns": chat.parse_turns(col("formatted")),
            "loss": chat.extract_loss_text(col("mask")),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts_df = parsed_df.select(
        col("conv_id").cast("long"),
        "part",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", serialized_turns).cast("binary").alias("turns"),
        length("loss").cast("long").alias("loss_chars"),
        col("loss").cast("binary"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    single_part_df = parts_df.filter("is_whole").select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part_df = (
        parts_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.unionByName(
        multi_part_df.mapInArrow(_digest_parts, single_part_df.schema.toNullable())
    )


def _digest_parts(batches: Batches) -> Batches:
    """Hash each conversation's parts incrementally and in order, since SHA-256 digests cannot be merged."""
    parts = (
        part for batch in slice_batches(batches, "turns") for part in batch.to_pylist()
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in conv_parts:
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard.jaccard_components(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    output_path = f"{create_scratch_folder(spark)}/tokens"
    token_files.write_token_files(
        table(spark, folder, "documents"),
        output_path,
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    stored_df = token_files.read_token_files(spark, output_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules at its language's certified cutoffs."""
    evaluated_df = quality_rules.evaluate_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )
