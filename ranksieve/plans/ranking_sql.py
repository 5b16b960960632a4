"""DuckDB reference SQL for the queries in ``ranking``."""

from ranksieve.plans.graph_sql import EDGE_CHANGES_MERGE
from ranksieve.plans.shared_sql import (
    CHANGES_CTE,
    DEGREES_CTE,
    EDGES_CTE,
    LINES_CTE,
    build_pagerank_cte,
    utc_trunc_sql,
)

_RANKS_CTE = f"""{EDGES_CTE}, {build_pagerank_cte()},
compared AS (SELECT id, rank, round(rank * count(*) OVER (), 6) AS relative FROM ranks)"""

_CHANGED_EDGES = f"SELECT 0, src, dst, n_edges FROM ({EDGE_CHANGES_MERGE})"

_SITE_EDGES_CTE = """
sited AS (
    SELECT src, dst, s.site AS src_site, d.site AS dst_site
    FROM graph_edges JOIN graph_nodes s ON s.vertex_id = src JOIN graph_nodes d ON d.vertex_id = dst
    WHERE s.site IS NOT NULL AND d.site IS NOT NULL)"""

_CONTENTS_CTE = """
contents AS (
    SELECT vertex_id AS id, content FROM graph_nodes JOIN source_files USING (file_path)
    WHERE octet_length(content) > 0)"""

PAGERANK_ALL_VERTICES = f"WITH {_RANKS_CTE} SELECT id, rank FROM ranks"

PAGERANK_FROM_TEXT = f"WITH {LINES_CTE}, {build_pagerank_cte()} SELECT id, rank FROM ranks WHERE rank > 0.0001"

PAGERANK_FIRST_ROUND = f"""
WITH {EDGES_CTE}, {build_pagerank_cte(iterations=1)}
SELECT id, before AS start_rank, incoming, lost * jump AS lost_share, rank FROM ranks_1"""

PAGERANK_LINK_FLOW = f"""
WITH {_RANKS_CTE}
SELECT src, dst, sum(rank * share) AS flow, flow / sum(flow) OVER (PARTITION BY dst) AS intake_share
FROM ranks_links JOIN ranks ON id = src GROUP BY src, dst"""

_TEN_ITERATIONS = " UNION ALL ".join(
    f"SELECT {i} AS i, * FROM ranks_{i}" for i in range(1, 11)
)

PAGERANK_MASS_BY_ROUND = f"""
WITH {EDGES_CTE}, {build_pagerank_cte(iterations=10)}
SELECT i AS round_no, sum(incoming) AS delivered, max(lost) AS lost,
       sum(abs(rank - before)) AS total_change
FROM ({_TEN_ITERATIONS}) GROUP BY i"""

PAGERANK_CONVERGED = f"""
WITH RECURSIVE {EDGES_CTE}, {build_pagerank_cte(iterations=1)},
routes AS MATERIALIZED (
    SELECT src, dst, share FROM ranks_links UNION ALL SELECT id, id, 0 FROM ranks_0),
states(n_rounds, id, jump, dangling, rank, moved) AS (
    SELECT 0, id, jump, dangling, rank, 1::DOUBLE FROM ranks_0
    UNION ALL
    SELECT n_rounds + 1, dst, jump, bool_or(dangling),
           0.15 * jump + 0.85 * (sum(rank * share) + max(lost) * jump) AS next_rank,
           abs(next_rank - sum(rank) FILTER (src = dst))
    FROM (SELECT *, sum(if(dangling, rank, 0)) OVER () AS lost FROM states
          QUALIFY sum(moved) OVER () >= 0.0001) JOIN routes ON src = id
    GROUP BY n_rounds, dst, jump)
SELECT id, rank, n_rounds FROM states QUALIFY n_rounds = max(n_rounds) OVER ()"""

PAGERANK_WEIGHTED = f"""
WITH {EDGES_CTE}, {build_pagerank_cte(edges="SELECT 0, src, dst, coalesce(weight, 1) FROM edges")}
SELECT id, rank FROM ranks"""

_EDGES_PER_ALPHA = "SELECT unnest([0, 5, 15, 50, 100]), src, dst, 1 FROM edges"

PAGERANK_ALPHA_SWEEP = f"""
WITH {EDGES_CTE}, {build_pagerank_cte(edges=_EDGES_PER_ALPHA, alpha="g / 100")}
SELECT g AS alpha_percent, id, rank FROM ranks"""

PAGERANK_TRUST_RATIO = f"""
WITH {_RANKS_CTE},
{build_pagerank_cte("trust", is_target="id IN (SELECT vertex_id FROM graph_nodes WHERE is_trusted)")}
SELECT id, ranks.rank, trust.rank AS trust_rank, trust.rank / ranks.rank AS trust_ratio
FROM ranks JOIN trust USING (id)"""

_EDGES_PER_TOPIC = "SELECT unnest((SELECT list(DISTINCT topic) FROM graph_nodes)), src, dst, 1 FROM edges"
_IN_TOPIC = "EXISTS (FROM graph_nodes WHERE vertex_id = id AND topic = g)"

PAGERANK_BY_TOPIC = f"""
WITH {EDGES_CTE}, {build_pagerank_cte(edges=_EDGES_PER_TOPIC, is_target=_IN_TOPIC)}
SELECT g AS topic, id, rank FROM ranks WHERE rank > 0"""

PAGERANK_ORDERED_EXPORT = f"""
WITH {_RANKS_CTE}
SELECT id, rank, row_number() OVER (ORDER BY id) AS line_no FROM compared WHERE relative > 1"""

PAGERANK_TOP_VERTICES = f"""
WITH {_RANKS_CTE}, {DEGREES_CTE}
SELECT (row_number() OVER (ORDER BY relative DESC, id))::INT AS position, id, rank, in_degree, site
FROM compared JOIN degrees USING (id) LEFT JOIN graph_nodes ON vertex_id = id
QUALIFY position <= 100"""

PAGERANK_TOP_PER_SITE = f"""
WITH {_RANKS_CTE}
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY relative DESC, id))::INT AS position,
       id, rank, rank / sum(rank) OVER (PARTITION BY site) AS site_share
FROM compared JOIN graph_nodes ON vertex_id = id WHERE site IS NOT NULL
QUALIFY position <= 3"""

PAGERANK_THRESHOLD_CURVE = f"""
WITH {_RANKS_CTE}
SELECT e::INT AS exponent, count(id) AS n_kept, coalesce(sum(rank), 0) AS rank_kept
FROM range(-2, 21) t(e) LEFT JOIN compared ON relative > pow(2, e) GROUP BY e"""

RANK_DEGREE_MODEL = f"""
WITH {_RANKS_CTE}, {DEGREES_CTE},
points AS (SELECT *, ln(1 + in_degree) AS x, ln(rank) AS y FROM ranks JOIN degrees USING (id)),
fit AS (SELECT if(min(x) = max(x), 0, regr_slope(y, x)) AS slope FROM points)
SELECT id, in_degree, rank,
       exp(avg(y) OVER () + (FROM fit) * (x - avg(x) OVER ())) AS expected_rank,
       rank / exp(avg(y) OVER () + (FROM fit) * (x - avg(x) OVER ())) AS lift
FROM points"""

SITE_GRAPH_PAGERANK = f"""
WITH {_SITE_EDGES_CTE}, edges(src, dst) AS (SELECT src_site, dst_site FROM sited), {build_pagerank_cte()}, {DEGREES_CTE}
SELECT id AS site, out_degree, in_degree, rank FROM ranks JOIN degrees USING (id)"""

PAGERANK_WITHIN_SITES = f"""
WITH {_SITE_EDGES_CTE}, {build_pagerank_cte(edges="SELECT src_site, src, dst, 1 FROM sited WHERE src_site = dst_site")}
SELECT id, g AS site, rank FROM ranks"""

_MERGED_EDGES = """
    SELECT 0, coalesce(s.leader, src), coalesce(d.leader, dst), 1
    FROM edges LEFT JOIN leaders s ON s.id = src LEFT JOIN leaders d ON d.id = dst"""

PAGERANK_MIRRORS_MERGED = f"""
WITH {EDGES_CTE}, {_CONTENTS_CTE},
leaders AS (
    SELECT id, min(id) OVER same AS leader, count(*) OVER same AS n
    FROM contents WINDOW same AS (PARTITION BY content)),
{build_pagerank_cte(edges=_MERGED_EDGES)}
SELECT id, coalesce(n, 1) AS group_size, rank FROM ranks LEFT JOIN leaders USING (id)"""

CANONICAL_PAGE_BY_RANK = f"""
WITH {_RANKS_CTE}, {_CONTENTS_CTE}
SELECT id, first(id) OVER (same ORDER BY relative DESC, id) AS canonical_id,
       sum(rank) OVER same AS group_rank
FROM compared JOIN contents USING (id) WINDOW same AS (PARTITION BY content)
QUALIFY count(*) OVER same > 1"""

PAGERANK_SHIFT_AFTER_CHANGES = f"""
WITH {_RANKS_CTE}, {build_pagerank_cte("later", _CHANGED_EDGES)}
SELECT id, ranks.rank AS rank_before, later.rank AS rank_after, later.rank / ranks.rank AS growth
FROM ranks FULL JOIN later USING (id)"""

_WARM_START_RANK = "coalesce((SELECT rank FROM ranks WHERE ranks.id = v.id), jump)"

PAGERANK_WARM_START = f"""
WITH {_RANKS_CTE},
{build_pagerank_cte("later", _CHANGED_EDGES, 3, start=f"{_WARM_START_RANK} / sum({_WARM_START_RANK}) OVER ()")}
SELECT id, rank, id NOT IN (SELECT id FROM ranks) AS is_new FROM later"""

_WEEKLY_EDGES = """
    SELECT week, src, dst, 1
    FROM (SELECT unnest((FROM weeks)) AS week, * FROM edges)
    ANTI JOIN applied USING (week, src, dst)
    UNION ALL
    SELECT week, src, dst, 1 FROM applied
    QUALIFY op = 'put' AND 1 = row_number() OVER (
        PARTITION BY week, src, dst ORDER BY changed_at DESC, change_id DESC)"""

PAGERANK_WEEKLY_HISTORY = f"""
WITH {EDGES_CTE}, {CHANGES_CTE},
weeks AS (SELECT list(DISTINCT {utc_trunc_sql("week", "changed_at")}) FROM edge_changes),
applied AS (
    FROM (SELECT unnest((FROM weeks)) AS week, * FROM changes)
    WHERE {utc_trunc_sql("day", "changed_at")} < week + 7),
{build_pagerank_cte(edges=_WEEKLY_EDGES)}
SELECT g AS week_start, id, rank FROM ranks"""
