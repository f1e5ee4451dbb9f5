import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from fieldpost.llm.queries import histogram_shards
from fieldpost.llm.sharding import shard_by_bytes, write_shards
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows, read_table_rows


def assert_shards_balanced_and_contiguous(rows, num_shards):
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    mean_size = sum(row.size for row in rows) / num_shards
    max_doc_size = max(row.size for row in rows)
    assert set(by_shard) <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row.slot for row in by_shard[shard]) == list(
            range(len(by_shard[shard]))
        )
        assert abs(sum(row.size for row in by_shard[shard]) - mean_size) <= max(
            max_doc_size, 0.002 * mean_size
        )


def test_sharding_preserves_documents_and_balances_shards(spark, tables):
    rows = histogram_shards(spark, tables).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(tables, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        expected
    )
    assert_shards_balanced_and_contiguous(rows, 24)


@pytest.mark.parametrize(
    "key",
    ["doc_id", "-doc_id * doc_id * doc_id", "shiftleft(1L, int(doc_id % 64))", "null"],
)
def test_shards_and_slots_follow_custom_sort_key(spark, key):
    docs = make_documents_df(
        spark, [(n, generate_text(n, n % 17)) for n in range(-300, 900)]
    ).withColumn("own", expr(key))
    rows = sorted(
        shard_by_bytes(docs, 7, col("own")).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [row.doc_id for row in rows] == [
        doc_id for _, doc_id in sorted((row.own or 0, row.doc_id) for row in rows)
    ]
    assert_shards_balanced_and_contiguous(rows, 7)


def test_only_oversized_duplicate_groups_are_split_across_shards(spark):
    texts = (
        ["copy " * 9] * 600
        + [generate_text(n // 2, 9) for n in range(1_200)]
        + [generate_text("largest", 40)]
    )
    rows = shard_by_bytes(
        make_documents_df(spark, list(enumerate(texts))), 12
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 12)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        texts[0]
    ]


def test_sharding_is_independent_of_partitioning(spark, set_conf):
    docs = make_documents_df(spark, [(n, generate_text(n, n % 23)) for n in range(500)])
    expected = collect_sorted_rows(shard_by_bytes(docs, 5), "doc_id", "shard", "slot")
    set_conf("spark.sql.shuffle.partitions", 31)
    assert (
        collect_sorted_rows(
            shard_by_bytes(docs.repartition(3), 5), "doc_id", "shard", "slot"
        )
        == expected
    )


def test_edge_case_rows_round_trip_through_shard_files(spark, out):
    rows = write_shards(
        shard_by_bytes(make_documents_df(spark, make_edge_case_rows()), 3), str(out)
    ).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert all(row["key"] == row["row"] == row["`c"] == "extra" for row in rows)
    assert_shards_balanced_and_contiguous(rows, 3)


def test_empty_table(spark):
    assert shard_by_bytes(make_documents_df(spark, []), 4).collect() == []
