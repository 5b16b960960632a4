"""Query tests on tables small enough to compute the expected results by hand.

With the default chunking, a run of zeros is split every 16 bytes. A run of ones contains no anchor,
so it is split every 1024 bytes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ranksieve.plans.catalog import QUERIES
from tests import odd_tables
from tests.helpers import at, md5

ZEROS, ONES = bytes(16), b"\1" * 1024


def command(
    command_no: int, action: str, path: str, content: bytes | None = None
) -> tuple:
    return (
        command_no,
        1,
        action,
        path,
        16,
        512,
        1024,
        content,
        "out",
        at(100 * command_no),
    )


TABLES = {
    # Vertex 1 links to 2 and, with a lower weight, to 3. Both link back and are mirrors.
    "graph_edges": [(1, 2, 3), (1, 3, None), (2, 1, 5), (3, 1, 1)],
    "graph_nodes": [
        (1, "a", "sport", True),
        (2, "a", None, False, None, "b"),
        (3, "b", None, None, None, "c"),
    ],
    "edge_changes": [
        (1, "remove", 1, 3, None, at(1)),
        (2, "remove", 3, 1, None, at(1)),
    ],
    "source_files": [
        ("a.bin", 1, None, 2 * ZEROS + b"old"),
        ("b", 1, None, ONES + b"\1"),
        ("c", 1, None, ONES + b"\1"),
    ],
    "stored_files": [
        ("d/x", 1, at(0), ["p", "p", "q"]),
        ("d/e/y", 1, at(48), ["q", "r"]),
        ("z", 2, at(24), ["q", "lost"]),
    ],
    "stored_chunks": [("p", 1), ("q", 30), ("r", 200), (md5(b"old"), 3)],
    "store_tenants": [(1, "one")],
    "store_commands": [
        command(1, "upload", "f", 2 * ZEROS),
        command(2, "upload", "z", ZEROS + b"old"),
        command(3, "upload", "f", 2 * ZEROS),
        command(4, "download", "f"),
        command(5, "delete", "f"),
        command(6, "download", "f"),
        command(7, "upload", "f", b""),
    ],
    "image_blocks": [(9, 1, bytes(20)), (9, 2, b""), (9, 5, bytes(12)), (9, 6, b"x")],
}


def expected_vertex_1_rank(
    teleport_share: float, initial_rank: float, iterations: int = 5
) -> float:
    """Return vertex 1's rank, which oscillates about a fixed point as all other rank flows to it."""
    fixed_point = (0.15 * teleport_share + 0.85) / 1.85
    return fixed_point + (initial_rank - fixed_point) * (-0.85) ** iterations


PLAIN = expected_vertex_1_rank(1 / 3, 1 / 3)
PLAIN_BEFORE = expected_vertex_1_rank(1 / 3, 1 / 3, 4)
RANK_SEEDED_FROM_1 = expected_vertex_1_rank(1, 1)
WARM_START_RANK = expected_vertex_1_rank(1 / 2, PLAIN / (PLAIN + (1 - PLAIN) / 2), 3)

EXPECTED = {
    "pagerank_weighted": [
        (1, PLAIN),
        (2, 0.05 + 0.85 * PLAIN_BEFORE * 3 / 4),
        (3, 0.05 + 0.85 * PLAIN_BEFORE / 4),
    ],
    "pagerank_trust_ratio": [
        (1, PLAIN, RANK_SEEDED_FROM_1, RANK_SEEDED_FROM_1 / PLAIN),
        *(
            (
                n,
                (1 - PLAIN) / 2,
                (1 - RANK_SEEDED_FROM_1) / 2,
                (1 - RANK_SEEDED_FROM_1) / (1 - PLAIN),
            )
            for n in (2, 3)
        ),
    ],
    "pagerank_by_topic": [
        ("sport", 1, RANK_SEEDED_FROM_1),
        *(("sport", n, (1 - RANK_SEEDED_FROM_1) / 2) for n in (2, 3)),
    ],
    "site_graph_pagerank": [("a", 1, 1, 0.5), ("b", 1, 1, 0.5)],
    "pagerank_within_sites": [(1, "a", 0.5), (2, "a", 0.5)],
    "pagerank_mirrors_merged": [(1, 1, 0.5), (2, 2, 0.5)],
    "pagerank_warm_start": [
        (1, WARM_START_RANK, False),
        (2, 1 - WARM_START_RANK, False),
    ],
    "chunk_classify": [
        ("a.bin", 0, md5(ZEROS), "new"),
        ("a.bin", 1, md5(ZEROS), "repeat"),
        ("a.bin", 2, md5(b"old"), "stored"),
        ("b", 0, md5(ONES), "new"),
        ("b", 1, md5(b"\1"), "new"),
        ("c", 0, md5(ONES), "repeat"),
        ("c", 1, md5(b"\1"), "repeat"),
    ],
    "chunk_size_histogram": [
        ("anchor", 16, 2, 32, 1),
        ("end", 1, 2, 2, 1),
        ("end", 2, 1, 3, 1),
        ("forced", 1024, 2, 2048, 1),
    ],
    "dedup_method_comparison": [
        ("", 2, 2050, 1025, 513, 1025),
        ("bin", 1, 35, 35, 35, 19),
    ],
    "dedup_parameter_sweep": [
        (16, 64, 256, 13, 4, 2085, 276, 2085 / (276 + 16 * 13)),
        (16, 512, 1024, 7, 4, 2085, 1044, 2085 / (1044 + 16 * 7)),
        (64, 1024, 4096, 3, 2, 2085, 1060, 2085 / (1060 + 16 * 3)),
        (1024, 4096, 16384, 3, 2, 2085, 1060, 2085 / (1060 + 16 * 3)),
    ],
    "store_chunk_index": [
        ("lost", None, 1, 1, None),
        ("p", 1, 2, 1, 1),
        ("q", 30, 3, 3, 60),
        ("r", 200, 1, 1, 0),
    ],
    "store_file_exclusive_bytes": [
        ("d/e/y", 230, 230, 200),
        ("d/x", 32, 31, 1),
        ("z", 30, 30, 0),
    ],
    "store_folder_usage": [
        ("", 3, 292, 231),
        ("d/", 2, 262, 231),
        ("d/e/", 1, 230, 230),
    ],
    "store_tenant_chargeback": [
        (1, "one", 2, 262, 231, 201, 221),
        (2, None, 1, 30, 30, 0, 10),
    ],
    "store_tenant_overlap": [(1, 2, 1, 30, 231)],
    # Daily usage is 31, 31, 231 bytes for tenant 1 and 0, 30, 30 bytes for tenant 2.
    "store_growth_forecast": [
        (1, 231, 100, 293 / 3 + 91 * 100),
        (2, 30, 15, 20 + 91 * 15),
    ],
    "store_running_report": [
        (1, 1, 2, 1, 32, 16, 2.0),
        (2, 2, 4, 2, 51, 19, 2.68),
        (3, 2, 4, 2, 51, 19, 2.68),
        (7, 2, 2, 2, 19, 19, 1.0),
    ],
    "store_version_history": [
        (1, "f", 1, at(100), at(300), "upload", False),
        (2, "z", 1, at(200), None, None, False),
        (3, "f", 2, at(300), at(500), "delete", True),
        (7, "f", 3, at(700), None, None, False),
    ],
    "store_command_downloads": [
        (4, 3, 2, 32, md5(2 * ZEROS)),
        (6, None, None, None, None),
    ],
    # The default as-of timestamp falls between the third and fourth commands.
    "store_restore_as_of": [
        ("f", 3, 2, 32, md5(2 * ZEROS)),
        ("z", 2, 2, 19, md5(ZEROS + b"old")),
    ],
    "store_merge": [
        (md5(b"old"), 3, 1, "both"),
        (md5(ZEROS), 16, 1, "second"),
        ("p", 1, 2, "first"),
        ("q", 30, 2, "first"),
        ("r", 200, 1, "first"),
    ],
    "image_roundtrip": [
        (9, 1, 0, 2, 20, md5(bytes(20))),
        (9, 2, 20, 0, 0, md5(b"")),
        (9, 5, 20, 1, 12, md5(bytes(12))),
        (9, 6, 32, 1, 1, md5(b"x")),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = odd_tables.write_tables(tmp_path_factory.mktemp("tiny"), TABLES)

    def run_query(name: str) -> list[tuple]:
        rows = QUERIES[name](spark, data_dir).toArrow().to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name]
    ]
