"""Exact top-k search over an index stratified by document length.

Within a stratum, a term's first posting has its highest frequency and so its highest impact. The
sum of these over a query's terms is an upper bound on every score in the stratum. A task scores a
shard's strata in descending bound order, and stops at the first that cannot reach the query's
current k-th best score. The running top-k carries over between shards, so each task returns at most
k rows per query.

Only the postings of query terms are shuffled. A frequent term has one row in every shard, so it
does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    row_number,
    struct,
)

from ranksieve.llm.blocks import group_start_mask, split_into_blocks, rebatch_by_group
from ranksieve.llm.lexical_index import (
    DIRECTORY_TERM,
    LexicalIndex,
    BM25Params,
    tokenize_terms,
)
from ranksieve.llm.texts import lengths_to_offsets, concat_ranges
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, scratch

# Target size of a query block, in terms plus result slots. Each block costs one index scan.
BLOCK_ENTRIES = 1_000_000

# Strata are scored in batches, and the batch size grows by this factor after each one.
_VISIT_GROWTH = 4


class _TopK:
    """A query's running top ``k`` documents. ``bar`` is the minimum score a candidate needs."""

    def __init__(self, k: int):
        self._k, self.bar = k, 1
        self.ids = self.scores = np.zeros(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top-k, breaking ties by ascending id."""
        is_eligible = scores >= self.bar
        if is_eligible.any():
            ids = np.append(self.ids, ids[is_eligible])
            scores = np.append(self.scores, scores[is_eligible])
            top = np.lexsort([ids, -scores])[: self._k]
            self.ids, self.scores = ids[top], scores[top]
            if len(top) == self._k:
                self.bar = self.scores[-1]


class _Shard:
    """An index shard (directory row first), with one posting list per term and stratum."""

    def __init__(self, rows: pa.Table, scoring: BM25Params):
        self._ids = rows["doc_ids"][0].values.to_numpy()
        normalisers, doc_strata, self._n_members = np.unique(
            rows["normalisers"][0].values, return_inverse=True, return_counts=True
        )
        self._first_member = lengths_to_offsets(self._n_members)[:-1]

        self._docs, tfs = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("docs", "tfs")
        )
        term_offsets = lengths_to_offsets(rows["df"].to_numpy())
        strata = doc_strata[self._docs]
        is_list_start = np.diff(strata, prepend=-1, append=-1) != 0
        is_list_start[term_offsets] = True
        self._list_borders = np.flatnonzero(is_list_start)
        self._list_strata = strata[self._list_borders[:-1]]
        self._first_list = self._list_borders.searchsorted(term_offsets)

        tf_offsets = np.flatnonzero(
            is_list_start | (np.diff(tfs, prepend=0, append=0) != 0)
        )
        run_impacts = scoring.impacts(
            tfs[tf_offsets[:-1]], normalisers[strata[tf_offsets[:-1]]]
        )
        self._impacts = run_impacts.repeat(np.diff(tf_offsets))

    def _score(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        strata: np.ndarray,
        top_k: _TopK,
    ):
        """Score ``strata`` into ``top_k``, given all of the query's posting lists in them."""
        starts = self._list_borders[list_ids]
        sizes = self._list_borders[list_ids + 1] - starts
        postings = concat_ranges(starts, sizes)
        scores = np.zeros(len(self._ids), np.int64)
        np.add.at(
            scores,
            self._docs[postings],
            self._impacts[postings] * weights.repeat(sizes),
        )
        doc_indices = concat_ranges(self._first_member[strata], self._n_members[strata])
        top_k.offer(self._ids[doc_indices], scores[doc_indices])

    def search(self, terms: np.ndarray, weights: np.ndarray, top_k: _TopK) -> None:
        """Update ``top_k`` from this shard. ``terms`` holds the query terms' row indices."""
        n_lists = self._first_list[terms + 1] - self._first_list[terms]
        list_ids = concat_ranges(self._first_list[terms], n_lists)
        weights = weights.repeat(n_lists)
        strata = self._list_strata[list_ids]
        upper_bounds = np.zeros(len(self._n_members), np.int64)
        np.add.at(
            upper_bounds, strata, weights * self._impacts[self._list_borders[list_ids]]
        )

        pending = np.argsort(-upper_bounds)
        batch_size = _VISIT_GROWTH**2
        while len(pending := pending[upper_bounds[pending] >= top_k.bar]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[batch] = True
            list_mask = in_batch[strata]
            self._score(list_ids[list_mask], weights[list_mask], batch, top_k)
            batch_size *= _VISIT_GROWTH


def _search_shards(
    block: Broadcast, scoring: BM25Params, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` documents in a partition's shards for each query in the block."""
    queries = block.value.combine_chunks()
    terms, weights = queries["terms"].chunk(0).flatten().flatten()
    terms = terms.dictionary_encode()
    weights = weights.to_numpy()
    spans = list(
        pairwise(lengths_to_offsets(pc.list_value_length(queries["terms"]).to_numpy()))
    )
    results = [_TopK(k) for _ in spans]

    for shards in rebatch_by_group(batches, ["shard"]):
        shard_starts = np.flatnonzero(group_start_mask(shards, ["shard"])).tolist()
        for rows in (
            shards[start:end] for start, end in pairwise([*shard_starts, len(shards)])
        ):
            shard = _Shard(rows, scoring)
            # Map terms missing from the shard to the directory row, which has no postings.
            term_rows = pc.index_in(terms.dictionary, rows["term"].chunk(0)).fill_null(
                0
            )
            term_rows = term_rows.take(terms.indices).to_numpy()
            for (start, end), top_k in zip(spans, results):
                shard.search(term_rows[start:end], weights[start:end], top_k)

    query_indices = np.repeat(
        np.arange(len(results)), [len(top_k.ids) for top_k in results]
    )
    yield pa.record_batch(
        {
            "query_id": queries["query_id"].chunk(0).take(query_indices),
            "doc_id": np.concatenate([top_k.ids for top_k in results]),
            "score": np.concatenate([top_k.scores for top_k in results]),
        }
    )


def _compute_query_weights(
    index: LexicalIndex, query_terms: DataFrame, k: int
) -> DataFrame:
    """Return each query's distinct ``terms`` with a positive IDF weight across all shards."""
    query_terms = materialize(query_terms.distinct())
    counts = index.shards.select("term", "df").join(
        query_terms.select("term"), "term", "left_semi"
    )
    idf_sql = (
        f"floor(1000D * ln({2 * index.n_docs + 2}D / (2D * sum(df) + 1D))) AS weight"
    )
    weights = materialize(
        counts.groupBy("term").agg(expr(idf_sql)).filter("weight > 0")
    )
    return (
        lookup_join(query_terms, weights, "term")
        .groupBy("query_id")
        .agg(
            collect_list(struct("term", "weight")).alias("terms"),
            expr(f"{k} + sum(1 + octet_length(term) div 16) AS size"),
        )
    )


def _search_block(index: LexicalIndex, block: DataFrame, k: int) -> DataFrame:
    spark = block.sparkSession
    queries = block.select("query_id", "terms").toArrow()
    schema = block.selectExpr("query_id", "size AS doc_id", "size AS score").schema
    if not len(queries):
        return spark.createDataFrame([], schema)
    terms = block.select(
        explode(array_append("terms.term", DIRECTORY_TERM)).alias("term")
    )
    search = partial(
        _search_shards, spark.sparkContext.broadcast(queries), index.scoring, k
    )
    return materialize(
        index.shards.join(broadcast(terms), "term", "left_semi")
        .repartition("shard")
        .sortWithinPartitions("shard", col("term") != DIRECTORY_TERM)
        .mapInArrow(search, schema)
    )


def search_index(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 50,
    *,
    block_entries: int = BLOCK_ENTRIES,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents for each query.

    The output columns are ``item_id`` (the query id), ``rank`` (1-based), ``doc_id`` and ``score``.
    A score is the sum of weight times impact over the query's distinct terms, and only positive
    scores are returned. Ties are broken by ascending document id. The result is exact. Queries are
    split by size into blocks of about ``block_entries``, collected and broadcast one at a time.

    Null or empty queries produce no rows, and long queries are never truncated. Rows with the same
    id, including a null id, form one query. Other columns are ignored, and empty input gives an
    empty result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    terms = queries.select(
        col(id_col).alias("query_id"), explode(tokenize_terms(text_col))
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    with scratch(queries.sparkSession) as keep:
        weighted_queries = _compute_query_weights(
            index, terms.toDF("query_id", "term"), k
        )
        blocks = split_into_blocks(weighted_queries, ["query_id"], block_entries)
        candidates = reduce(
            DataFrame.union, (_search_block(index, block, k) for block in blocks)
        )
        return keep(
            candidates.withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select(col("query_id").alias("item_id"), "rank", "doc_id", "score")
        )
