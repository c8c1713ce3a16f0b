from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from feedwright.llm import queries
from feedwright.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import (
    assert_extra_columns_survive,
    collect_by_doc_id,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import data_dir, collect_multiset, read_table_rows


def assert_balanced_sorted_shards(rows: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sort_keys = [
        (row.curve_index, row.doc_id)
        for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_manifest_supports_file_skipping_on_either_dimension(
    spark, as_if_large, tmp_path
):
    points_df = spark.range(4_096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "format_string('%02d', id div 64) AS y"
    )
    written_df = write_shards(
        assign_hilbert_shards(points_df, ["x", "y"], 16, rows_per_file=64),
        str(tmp_path / "shards"),
    )
    assert_balanced_sorted_shards(written_df.collect(), 16)
    manifest_df = build_shard_manifest(written_df, ["x", "y"])
    assert manifest_df.count() == len(list(tmp_path.rglob("*.parquet"))) == 64
    assert manifest_df.filter("exp(20) BETWEEN min_x AND max_x").count() == 8
    assert manifest_df.filter("'20' BETWEEN min_y AND max_y").count() == 8


def test_writes_grid_in_hilbert_order_with_long_texts_and_glob_characters_in_path(
    spark, tmp_path
):
    curve = [(0, 0)]
    for side in (1, 2, 4):
        left_half = [(y, x) for x, y in curve] + [(x, y + side) for x, y in curve]
        curve = left_half + [(2 * side - 1 - x, y) for x, y in reversed(left_half)]
    columns = (
        "id AS doc_id",
        "id % 8 AS x",
        "id div 8 AS y",
        "repeat('é', 9000 * id) AS text",
    )
    points_df = spark.range(64).selectExpr(*columns)
    written_df = write_shards(
        assign_hilbert_shards(points_df, ["x", "y"], 5, bits=3),
        str(tmp_path / "run [1]"),
    )
    actual = (
        written_df.orderBy("shard", "slot")
        .selectExpr("x", "y", "length(text)")
        .collect()
    )
    assert actual == [(x, y, 9_000 * (x + 8 * y)) for x, y in curve]


def test_shards_stay_balanced_with_nulls_and_skewed_keys(spark, as_if_large):
    rng = random.Random(0)
    rows = [(doc_id, "same", "en", "hot") for doc_id in range(-100, 200)]
    rows += [
        (
            doc_id,
            rng.choice([None, "", "é" * doc_id]),
            rng.choice([None, "", "\0"]),
            None,
        )
        for doc_id in range(200, 403)
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "shard", "slot", "rank"
    )
    sharded_df = assign_hilbert_shards(
        docs_df, ["source", "lang", "n_chars"], 7, rows_per_file=20
    )
    assert_balanced_sorted_shards(sharded_df.collect(), 7)
    assert collect_multiset(
        sharded_df.select("doc_id", "text", "lang", "source")
    ) == Counter(rows)
    assert_extra_columns_survive(sharded_df)


def test_duplicate_rows_share_a_shard_and_small_inputs_leave_shards_empty(
    spark, tmp_path
):
    docs_df = create_documents_df(spark, [(1, "a")] * 3 + [(2, "a"), (None, "a")])
    sharded_df = assign_hilbert_shards(docs_df, ["n_chars"], 10).select(
        "doc_id", "shard", "slot"
    )
    assert collect_multiset(sharded_df) == Counter(
        [(None, 0, 0), (1, 2, 0), (1, 2, 1), (1, 2, 2), (2, 8, 0)]
    )
    assert write_shards(
        assign_hilbert_shards(docs_df.limit(0), ["lang"], 3), str(tmp_path / "none")
    ).isEmpty()


def test_hilbert_shards_query_reports_size_and_checksum_for_every_document(spark):
    sf_dir = data_dir("sf0.01")
    rows_by_id = collect_by_doc_id(queries.hilbert_shards(spark, sf_dir))
    assert_balanced_sorted_shards(list(rows_by_id.values()), 40)
    for doc in read_table_rows(sf_dir, "documents"):
        text_bytes = doc["text"].encode()
        assert rows_by_id[doc["doc_id"]][1:4] == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "rows",
        )
