import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from farelake.llm import pfor, queries
from farelake.llm.token_files import Shard, read_token_files, write_token_files
from farelake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    to_multiset,
    make_documents_df,
    read_table,
    tokenize_whole_texts,
)

VOCABULARY = "word_bpe_49k.json"


def compress(values, percentile):
    compressor = pfor.Compressor(percentile)
    for chunk in np.array_split(values, 3):
        compressor.add(chunk)
    return pfor.CompressedBlocks(compressor.finish())


@examples(deadline=None, database=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.integers(1, 100),
    st.integers(),
)
def test_pfor_round_trips_full_and_range_reads(
    count, bits, outlier_bits, percentile, seed
):
    rng = random.Random(seed)
    values = [
        rng.getrandbits(outlier_bits if rng.random() < 0.1 else bits)
        for _ in range(count)
    ]
    blocks = compress(np.array(values, np.uint32), percentile)
    start, stop = sorted(rng.choices(range(count + 1), k=2))
    assert (
        blocks.read().tolist() == values
        and blocks.read(start, stop).tolist() == values[start:stop]
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1000 + np.arange(256, dtype=np.uint32) % 8
    values[[5, 77, 200]] = 2**32 - 1
    assert compress(values, 90).index.tolist() == [
        (1000, 0, 0),
        (1000, 3, 2),
        (0, 6, 3),
    ]


def test_stored_token_ids_match_tokenizer_output(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    docs = sorted(read_table(dataset_dir), key=lambda doc: doc["doc_id"])
    ids_per_doc = tokenize_whole_texts(VOCABULARY, (doc["text"] for doc in docs), 2)
    docs_with_offsets = zip(
        docs, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
    )
    expected = Counter(
        (doc["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc, start, ids in docs_with_offsets
    )
    assert to_multiset(queries.stored_token_ids(spark, str(dataset_dir))) == expected


def test_edge_case_rows_round_trip_across_shards(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", 3)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    write_token_files(
        make_documents_df(spark, EDGE_CASE_ROWS),
        str(tmp_path),
        resolve_tokenizer_path(VOCABULARY),
        2,
        file_tokens=1,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, -6, 1, 2, 3, 4, 4, 4, 5]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    expected = zip(
        EDGE_CASE_ROWS,
        tokenize_whole_texts(VOCABULARY, (row[1] for row in EDGE_CASE_ROWS), 2),
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(
        (row[0], pack_token_ids(ids)) for row, ids in expected
    )

    shard_bytes = [
        path.read_bytes() for path in sorted((tmp_path / "shards").glob("part-*"))
    ]
    stored_ids = [
        shard.ids(i).tobytes()
        for shard in map(Shard, shard_bytes)
        for i in range(len(shard.doc_ids))
    ]
    assert len(shard_bytes) > 3 and stored_ids == [row.ids for row in rows]
    with pytest.raises(ValueError, match="damaged"):
        # Deliberately corrupt the first byte.
        Shard(b"\xff" + shard_bytes[0][1:])


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(VOCABULARY),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
