"""Small input tables covering known edge cases.

All data is synthetic, including the malformed lines, unsafe file names and corrupt chunks.
"""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from ranksieve.sources.tables import SCHEMAS, table_path
from tests import brute_force
from tests.helpers import make_arrow_table, at, md5

LOWEST, HIGHEST = -(2**63), 2**63 - 1

LINE_CASES = [
    ("\N{ZERO WIDTH NO-BREAK SPACE}90 91", "not_integer", None, None),
    ("1 2 7", "ok", 1, 2),
    ("1 2", "ok", 1, 2),
    ("\t 1 3\t", "ok", 1, 3),
    ("\x00\x1f2 3\r", "ok", 2, 3),
    ("3 1 x\r92 93", "ok", 3, 1),
    ("-3 +4 x y", "ok", -3, 4),
    ("5 5  1", "ok", 5, 5),
    ("-0 " + "0" * 40 + "7", "ok", 0, 7),
    (f"{LOWEST} {HIGHEST}", "ok", LOWEST, HIGHEST),
    ("", "blank", None, None),
    (" \t\x01", "blank", None, None),
    ("1", "one_field", None, None),
    ("1\t2", "one_field", None, None),
    ("1\N{NO-BREAK SPACE}2", "one_field", None, None),
    ("1  2", "not_integer", None, None),
    ("1 2\t 5", "not_integer", None, None),
    ("1 2\r 5", "not_integer", None, None),
    ("1 2\N{LINE SEPARATOR}", "not_integer", None, None),
    ("1 2\x7f", "not_integer", None, None),
    ("# a b", "not_integer", None, None),
    ("1.0 2", "not_integer", None, None),
    ("+ -", "not_integer", None, None),
    ("1 \N{ARABIC-INDIC DIGIT THREE}", "not_integer", None, None),
    (f"{HIGHEST + 1} x", "not_integer", None, None),
    (f"{HIGHEST + 1} 1", "overflow", None, None),
    (f"1 {LOWEST - 1}", "overflow", None, None),
]


def _make_cycle_edges(*ids: int) -> list[tuple[int, int]]:
    return list(pairwise([*ids, ids[0]]))


def _generate_graph_rows(rng: Random) -> dict[str, list[tuple]]:
    edges = [(rng.randrange(1, 25), rng.randrange(1, 30)) for _ in range(70)]
    edges += [(7, 8)] * 40 + [(3, n) for n in range(1, 25)]
    edges += [(LOWEST, HIGHEST), (HIGHEST, 1), (0, 0), (40, 40)]
    edges += [(None, 41), (42, None), (None, None)]
    edges += [(1, 50), *pairwise(range(50, 62)), (50, 55), (52, 63)]
    edges += _make_cycle_edges(70, 71, 72) + [(2, 70), (2, 71), (4, 70), (72, 72)]
    edges += (
        _make_cycle_edges(-5, -6)
        + _make_cycle_edges(80, 81)
        + [(81, 70)]
        + _make_cycle_edges(82, 83)
        + [(83, 84)]
    )
    weights = [None, 0, -3, 1, 1, 2, 5, 2**31 - 1]

    file_paths = [
        "a/copy 1.txt",
        "a/b/copy%202.txt",
        "a/empty",
        "a/unreadable",
        "a/b/edited.txt",
        "?",
    ]
    pages = [
        (
            vertex,
            rng.choice(["big", "big", "big", "Big", "", "it's", None]),
            rng.choice(["news", "News", "a 'b'", "", None, None]),
            rng.choice([True, False, None]),
            rng.choice([True, False, None]),
            rng.choice([*file_paths, None]),
        )
        for vertex in [LOWEST, *range(0, 28), *range(50, 56), 70, 71, 72]
    ]
    pages.append((-99, "big", "only off the graph", True, True, file_paths[0]))

    changes = [
        (
            change_id,
            rng.choice(["put", "put", "put", "remove", "PUT", None]),
            *rng.choice(
                [*edges[::9], (rng.randrange(9), 1), (None, 1), (40, 40), (95, 96)]
            ),
            rng.choice(weights),
            at(rng.choice([0, 6, 6, 23.999, 24, 167.999, 168, 600])),
            at(700),
        )
        for change_id in rng.sample(range(1000), 90)
    ]
    changes += [*changes[:12], (1000, "frob", 1, 2, 1, at(-1), at(0))]

    mixed_lines = [text for text, *_ in LINE_CASES]
    valid_lines = [f"{src} {dst} 1" for src, dst in edges[:90]]
    files = {
        "mixed.txt": mixed_lines,
        "_clean 1.txt": valid_lines[:50],
        "b": valid_lines[50:],
        "only-bad": [""],
    }
    return {
        "graph_edges": [(*edge, rng.choice(weights)) for edge in edges],
        "graph_nodes": pages,
        "edge_changes": changes,
        "edge_lines": [
            (f, n, t) for f, lines in files.items() for n, t in enumerate(lines, 1)
        ],
    }


def _generate_store_rows(rng: Random, base_data: bytes) -> dict[str, list[tuple]]:
    other_data = rng.randbytes(3000)
    data_to_corrupt = rng.randbytes(6000)
    small_data = rng.randbytes(900)
    contents = {
        "a/copy 1.txt": base_data,
        "a/b/edited.txt": base_data,
        "A/near.txt": base_data + b"tail",
        "a/unreadable": other_data,
        "/rooted//twice/": other_data[:2000],
        "": bytes(100),
        "a/empty": small_data,
        "zeros.db": b"",
        "emptied too": b"",
        "\N{GRINNING FACE}/x": base_data[:3000] + bytes(64),
        "\N{FULLWIDTH LATIN SMALL LETTER A}/x": base_data[:3000] + bytes(64),
    }
    chunks_by_path = {
        path: brute_force.chunks(content) for path, content in contents.items()
    }
    recipes = {
        path: [md5(chunk) for chunk in chunks]
        for path, chunks in chunks_by_path.items()
    }
    stored_chunks = {
        md5(chunk): (len(chunk), chunk)
        for chunks in chunks_by_path.values()
        for chunk in chunks
    }

    missing, null_payload, truncated, corrupted, wrong_size, orphan = (
        brute_force.chunks(data_to_corrupt)[:6]
    )
    stored_chunks[md5(null_payload)] = (len(null_payload), None)
    stored_chunks[md5(truncated)] = (len(truncated), truncated[:-1])
    stored_chunks[md5(corrupted)] = (len(corrupted), corrupted[::-1])
    stored_chunks[md5(wrong_size)] = (1, wrong_size)
    stored_chunks[md5(orphan)] = (len(orphan), orphan)
    stored_chunks[md5(b"hollow orphan")] = (13, None)
    recipes["bad/missing"] = [
        md5(missing),
        md5(b"lost for good"),
        *recipes[""],
        md5(missing),
    ]
    recipes["bad/hollow"] = [md5(null_payload)]
    recipes["bad/corrupt"] = [md5(truncated), md5(corrupted)]
    recipes["bad/mislabelled"] = [md5(wrong_size)]
    recipes["bad/null 1"] = recipes["bad/null 2"] = [None, *recipes["a/empty"]]
    recipes["bad/null 3"] = [*recipes["a/empty"], None]
    recipes["bad/only null"] = [None]

    sources = {
        "a/copy 1.txt": base_data,
        "a/b/copy%202.txt": base_data,
        "a/b/edited.txt": base_data[:2500] + b"an edit" + base_data[2500:],
        "a/empty": b"",
        "a/unreadable": None,
        "a/_b/.hidden": b"short",
        "a.d/no extension": data_to_corrupt,
        "a.d/c:d [1]*#?.": bytes(16),
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}.TXT": bytes(17),
        "cafe\N{COMBINING ACUTE ACCENT}.TXT": b"\xff" * 2048,
        "zeros.db": bytes(300) + b"\xff" * 1008 + bytes(40),
        "bad/null 1": small_data,
        "not really.gz": other_data,
    }
    download_paths = [*recipes, "A/COPY 1.TXT", None, "a/copy 1.txt", "a/copy 1.txt"]
    output_names = [
        "same",
        "same/below",
        "../outside",
        "/absolute",
        "",
        "n" * 300,
        "out/x",
        None,
    ]
    requests = [
        (i, "download", path, rng.choice(output_names), at(i % 3))
        for i, path in enumerate(download_paths * 2)
    ]
    delete_paths = [
        "a/copy 1.txt",
        "a/unreadable",
        "a/unreadable",
        "bad/missing",
        "zeros.db",
        "?",
        None,
    ]
    requests += [
        (100 + i, "delete", path, None, at(0)) for i, path in enumerate(delete_paths)
    ]
    requests += [
        (200, "Delete", "", None, at(0)),
        (201, None, "", "x", at(0)),
        *requests[::5],
    ]

    tenant_ids = [1, 1, 1, 2, 3, 4, 5, 99, None]
    hour_offsets = [-72, -72, -72.001, -48, -800, -2000]
    return {
        "stored_files": [
            (path, rng.choice(tenant_ids), at(rng.choice(hour_offsets)), recipe)
            for path, recipe in recipes.items()
        ],
        "stored_chunks": [
            (chunk_hash, *fields) for chunk_hash, fields in stored_chunks.items()
        ],
        "store_tenants": [
            (1, "a", 31),
            (2, "b", 0),
            (3, "c", None),
            (4, "d", 2**31 - 1),
            (5, "e", -1),
            (6, "idle", 1),
        ],
        "source_files": [
            (p, rng.choice(tenant_ids), None, c) for p, c in sources.items()
        ],
        "store_requests": requests,
    }


def _generate_commands(rng: Random, base_data: bytes) -> list[tuple]:
    valid_configs = [(16, 512, 1024)] * 4 + [
        (2, 6, 8),
        (48, 600, 1500),
        (64, 2, 64),
        (4, 2**31 - 2, 200),
    ]
    invalid_configs = [
        (15, 512, 1024),
        (16, 0, 1024),
        (-2, 4, 4),
        (64, 512, 32),
        (16, None, 1024),
    ]
    contents = [
        base_data[:1500],
        base_data[:1500],
        base_data[:900],
        bytes(80),
        b"x",
        b"",
        None,
    ]
    commands = [
        (
            command_id,
            rng.choice([1, 2, None]),
            rng.choice(
                ["upload"] * 7 + ["download"] * 3 + ["delete", "delete", "Upload", None]
            ),
            rng.choice(["hot", "hot", "hot", "Hot", "a/b", "c", "d", "", None]),
            *rng.choice(valid_configs * 2 + invalid_configs),
            rng.choice(contents),
            rng.choice([f"out/{command_id}", "same", "..", None]),
            at(rng.choice([0, 0, 1, 23.999, 24, 30, 100])),
            at(200),
        )
        for command_id in rng.sample(range(-50, 500), 150)
    ]
    return commands + commands[:20]


def _generate_image_blocks(rng: Random, base_data: bytes) -> list[tuple]:
    images = {
        1: base_data + bytes(700) + b"\xff" * 2500,
        2: base_data[:4000],
        3: b"tiny",
        LOWEST: bytes(50),
    }
    blocks = [(4, 0, b""), (1, -1, b"")]
    for image_id, content in images.items():
        boundaries = [0, *sorted(rng.choices(range(len(content)), k=8)), len(content)]
        block_numbers = [LOWEST, *sorted(rng.sample(range(10**12), 7)), HIGHEST]
        blocks += [
            (image_id, n, content[a:b])
            for n, (a, b) in zip(block_numbers, pairwise(boundaries))
        ]
    return rng.sample(blocks, len(blocks)) + blocks[::4]


def generate_table_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    base_data = rng.randbytes(6000)
    text = "".join(rng.choices("abc \N{EURO SIGN}\N{GRINNING FACE}\n", k=1500))
    return {
        **_generate_graph_rows(rng),
        **_generate_store_rows(rng, base_data),
        "store_commands": _generate_commands(rng, base_data),
        "image_blocks": _generate_image_blocks(rng, base_data),
        "documents": [
            (3, text),
            (-1, text),
            (2, "x" + text),
            (4, ""),
            (5, None),
            (6, "a"),
        ],
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``folder`` as Parquet; those not in ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)
