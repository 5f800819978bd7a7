import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.sharding import (
    MoveGroup,
    approve_moves_within_quotas,
    partition_graph,
    shard_documents,
)
from riskloom.session import create_small_dataframe
from tests.llm.corpus import bag, edge_case_rows, generate_text, table


def get_shard_loads(assignments):
    loads = Counter()
    for row in assignments:
        loads[row.shard] += row.size
    return [loads[shard] for shard in range(8)]


def assert_contiguous_slots(assignments):
    for shard, count in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(count)
        )


@given(
    st.lists(
        st.tuples(
            st.floats(0, 1), st.integers(0, 3), st.integers(1, 3), st.integers(1, 30)
        ),
        max_size=30,
    )
)
def test_approved_moves_keep_every_shard_within_quota(moves):
    move_groups = [
        MoveGroup(gain, src, (src + step) % 4, i, size)
        for i, (gain, src, step, size) in enumerate(moves)
    ]
    approved, loads = approve_moves_within_quotas(move_groups, [1000] * 4, 990, 1010)
    for shard, load in enumerate(loads):
        assert 990 <= load <= 1010
        assert load == 1000 + sum(
            move.size * ((move.target == shard) - (move.shard == shard))
            for move in approved
        )


def test_swaps_are_approved_without_spare_capacity():
    swap = [MoveGroup(1.0, 0, 1, 0, 50), MoveGroup(1.0, 1, 0, 0, 50)]
    assert approve_moves_within_quotas(
        [*swap, MoveGroup(0.1, 0, 1, 1, 5)], [100, 100], 100, 100
    ) == (swap, [100, 100])


def test_label_propagation_reduces_edge_cut_and_keeps_shards_balanced(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 5 * 5 + rng.randrange(5))
        for node in range(4000)
        for _ in range(2)
    ]
    nodes_df = create_small_dataframe(
        spark, [(node, 1 + node % 3) for node in range(5000)], "node long, size long"
    )
    shard_by_node = dict(
        partition_graph(
            nodes_df,
            create_small_dataframe(spark, edges, "node long, neighbour long"),
            slack=0.01,
        ).collect()
    )
    assert len(shard_by_node) == 5000
    # Random assignment would cut about 7/8 of the edges, excluding self-loops.
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.15 * len(edges)
    for shard in range(8):
        assert (
            abs(
                sum(
                    1 + node % 3
                    for node in shard_by_node
                    if shard_by_node[node] == shard
                )
                - 9999 / 8
            )
            <= 13
        )


def test_colocates_exact_duplicates_and_most_documents_sharing_a_paragraph(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(50, doc_id // 2)}\n{generate_text(10 + doc_id % 50, 5000 + doc_id)}",
        )
        for doc_id in range(1200)
    ]
    rows += [(2000 + i, rows[i % 7][1]) for i in range(60)] + edge_case_rows(3000)
    assignments = shard_documents(table(spark, rows)).collect()
    payloads = [(row[0], (row[1] or "").encode()) for row in rows]
    assert bag(row[:3] for row in assignments) == bag(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in payloads
    )
    assert_contiguous_slots(assignments)
    assert max(get_shard_loads(assignments)) < 1.01 * min(get_shard_loads(assignments))

    shards_by_checksum = defaultdict(set)
    for row in assignments:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert {len(shards) for shards in shards_by_checksum.values()} == {1}
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert (
        sum(
            shard_by_doc[doc_id] == shard_by_doc[doc_id + 1]
            for doc_id in range(0, 1200, 2)
        )
        > 0.7 * 600
    )


def test_oversized_duplicate_group_is_split_to_balance_shards(spark):
    rows = [
        (doc_id, generate_text(40, doc_id if doc_id % 3 else 0))
        for doc_id in range(1500)
    ]
    assignments = shard_documents(table(spark, rows), passes=2).collect()
    assert_contiguous_slots(assignments)
    assert max(get_shard_loads(assignments)) < 1.02 * min(get_shard_loads(assignments))
