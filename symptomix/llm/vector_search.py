"""Exact top-k search by inner product with M-trees.

Every task builds M-trees over its own vectors, one for each few thousand, and searches
them best-first: pages of entries with covering radii, and each entry's distance to its
parent, let the triangle inequality rule out pages and entries before their distances are
computed.  One more coordinate turns largest inner product into smallest distance: with it
all vectors of a tree are equally long.

Queries are broadcast in blocks of bounded size.  A task keeps the best results of each
query over all its trees, so it sends k rows per query, and no candidate pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from symptomix.session import new_run_dir

PAGE = 256
TREE = 16_384
QUERY_BLOCK = 20_000
SLACK = 1e-6  # relative error allowed for in distances; scores themselves are exact


@dataclass
class Page:
    """Entries of one node: their points, distances to the node's own centre, and what hangs below."""

    points: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | None = None  # of the pages below; None in a leaf
    below: list[Page] | None = None
    rows: np.ndarray | None = None  # in a leaf: positions in the tree's table


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - centre).sum(axis=1))


def build(points: np.ndarray, seed: int = 1) -> Page:
    """An M-tree, from the leaves up: entries join their nearest centre, and centres are the entries above."""
    random = np.random.default_rng(seed)
    page, below = Page(points, np.zeros(len(points)), rows=np.arange(len(points))), None
    radii = np.zeros(len(points))
    while len(page.points) > PAGE:
        entries = page.points
        centres = entries[random.choice(len(entries), len(entries) * 2 // PAGE + 1, replace=False)]
        near = np.concatenate([(np.square(centres).sum(axis=1) - 2 * part @ centres.T).argmin(axis=1)
                               for part in np.array_split(entries, len(entries) // 4096 + 1)])
        pages, tops, reach = [], [], []
        for c in np.unique(near):
            own = np.flatnonzero(near == c)
            far = distances(entries[own], centres[c])
            order = np.argsort(far)
            for at in range(0, len(own), PAGE):  # a crowded centre gets several pages, the nearest entries first
                some, d = own[order[at:at + PAGE]], far[order[at:at + PAGE]]
                pages.append(Page(entries[some], d, *((None, None, some) if below is None else (radii[some], [below[i] for i in some], None))))
                tops.append(centres[c])
                reach.append((d + radii[some]).max())
        if len(pages) >= len(entries):
            break
        below, radii = pages, np.array(reach)
        page = Page(np.array(tops), np.zeros(len(tops)), radii, below)
    return page


def floors(vectors: pd.Series) -> np.ndarray:
    """floor(256 * x) of every component, as whole numbers in doubles."""
    return np.floor(256 * np.stack(vectors.to_list()).astype(np.float64))


def search(tree: Page, ids: np.ndarray, vectors: np.ndarray, length2: float, query: np.ndarray, own: int, k: int, best: list) -> None:
    """Improve ``best``, a heap of the k best (score, -vec_id), by the entries of one tree."""
    size2, point = float(query @ query), np.append(query, 0.0)
    slack = SLACK * (1 + np.sqrt(size2 + length2))
    reach = lambda: np.inf if len(best) < k else np.sqrt(max(0.0, size2 + length2 - 2 * best[0][0])) + slack
    queue, count = [(0.0, 0, None, tree)], 0
    while queue:
        bound, _, to_centre, page = heapq.heappop(queue)
        limit = reach()
        if bound > limit:
            break
        able = np.arange(len(page.points))
        if to_centre is not None:
            spare = limit if page.radii is None else limit + page.radii
            able = np.flatnonzero(np.abs(page.to_parent - to_centre) <= spare + slack)
        if page.below is None:
            rows = page.rows[able]
            scores = vectors[rows] @ query
            if len(best) == k:
                good = scores >= best[0][0]
                rows, scores = rows[good], scores[good]
            elif len(rows) > 4 * k:
                order = np.lexsort((ids[rows], -scores))[:k + (ids[rows] == own).sum()]
                rows, scores = rows[order], scores[order]
            for found in zip(scores.tolist(), (-ids[rows]).tolist()):
                if -found[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        else:
            far = distances(page.points[able], point)
            for i, d in zip(able.tolist(), far.tolist()):
                if (low := d - page.radii[i]) <= limit:
                    count += 1
                    heapq.heappush(queue, (low, count, d, page.below[i]))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` rows with the largest inner product: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` (long) and ``embedding``.  Components count as
    floor(256 * x), so scores are whole numbers; equal ones go to the smaller vec_id.  A
    query's own id is no candidate, and neither are vectors of another length.  Vectors that
    are null, empty or hold null or non-finite components take no part.  Repeated query ids
    are searched once.  Scores are exact up to 2^53.
    """
    spark, run_dir = vectors.sparkSession, new_run_dir(vectors.sparkSession, "top_matches")
    sound = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors, queries = (t.select("vec_id", "embedding").where(sound) for t in (vectors, queries))
    queries = queries.dropDuplicates(["vec_id"])
    blocks = queries.count() // QUERY_BLOCK + 1

    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), list(asked["embedding"])))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, points = shared.value
            asked = [np.floor(256 * np.asarray(q, np.float64)) for q in points]
            best: list[list] = [[] for _ in asked]
            for batch in batches:
                for at in range(0, len(batch), TREE):
                    part = batch.iloc[at:at + TREE]
                    for size, same in part.groupby(part["embedding"].map(len)):
                        ids, table = same["vec_id"].to_numpy(), floors(same["embedding"])
                        lengths = np.square(table).sum(axis=1)
                        tree = build(np.column_stack([table, np.sqrt(lengths.max() - lengths)]))
                        for own, query, found in zip(names, asked, best):
                            if len(query) == size:
                                search(tree, ids, table, lengths.max(), query, own, k, found)
            rows = [(own, -i, int(score)) for own, found in zip(names.tolist(), best) for score, i in found]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

        (vectors.mapInPandas(find, "query_id long, vec_id long, score long")
         .write.parquet(f"{run_dir}/block={block}"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema("query_id long, vec_id long, score long, block int").parquet(run_dir)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
