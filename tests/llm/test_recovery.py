"""Results must not change when Spark recomputes shuffle output after an executor is lost."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from farelake.llm import queries
from farelake.llm.chat import format_conversations
from tests.llm.corpus import to_multiset


@contextmanager
def losing_shuffles(spark):
    """Drop each shuffle's output once, shortly after it completes, when some tasks may already have read it."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    rng = random.Random(0)
    stop_event = Event()
    dropped_ids = set()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_shuffle_outputs(preexisting_ids):
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - dropped_ids:
                missing_partitions = tracker.findMissingPartitions(shuffle_id)
                if (
                    missing_partitions.isDefined()
                    and missing_partitions.get().isEmpty()
                    and not stop_event.wait(rng.uniform(0, 0.06))
                ):
                    if (
                        status := tracker.shuffleStatuses().get(shuffle_id)
                    ).isDefined():
                        status.get().removeOutputsOnExecutor(
                            spark.conf.get("spark.executor.id")
                        )
                        dropped_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, get_shuffle_ids())
        try:
            yield dropped_ids
        finally:
            stop_event.set()
        future.result()


def chats_in_parts(spark, folder):
    return queries.chat_digests(
        format_conversations(
            queries.table(spark, folder, "conversations"), part_bytes=500
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.importance_sample,
        queries.repeated_chunks_removed,
        queries.exact_duplicates,
        queries.secret_spans,
        queries.packed_documents,
        queries.source_mixture,
        chats_in_parts,
        queries.near_duplicates,
        queries.stored_token_ids,
        queries.quality_verdicts,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, settings, query
):
    folder = str(data_dir / "sf0.001")
    expected = to_multiset(query(spark, folder))
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", 12)
    with losing_shuffles(spark) as dropped_ids:
        actual = to_multiset(query(spark, folder))
    assert dropped_ids and actual == expected
