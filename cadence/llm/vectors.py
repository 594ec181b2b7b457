"""Nearest vectors by cosine, from an inverted file scanned a few dimensions at a time.

Vectors are scaled to length one, rotated at random and dealt to lists by their
nearest centre. A query looks into the lists with the nearest centres, as many as
hold nearly all true neighbours of some queries that are compared with every
vector. There candidates are compared by blocks of columns: after each block a test asks
whether the distance so far could still belong to one of the best, and drops
those for which that is improbable. What is left is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.arrow import map_batches
from cadence.llm.storage import stored

#: The index is fitted to this many vectors at most; every vector is indexed.
SAMPLE = 20_000
LIST_SIZE = 2_000
MOST_LISTS = 16_384
#: About so many queries search a part of a list in one task.
ASKED = 100_000
BLOCK = 16
#: How far a partial distance may lie above its expectation, in its own standard deviations about.
PATIENCE = 2.1
#: The share of true neighbours that must lie in the searched lists; the scan may lose a few of them.
RECALL = 0.95
#: About so many queries, up to twice as many, are compared with every vector to find how many lists that takes.
TRIED = 400


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # lengths neither vanish nor overflow
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` groups of the sample, by k-means on directions."""
    centres = sample[np.random.default_rng(0).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        some = np.abs(sums).max(axis=1) > 0
        centres[some] = unit(sums[some])
    return centres


def scan(query: np.ndarray, rows: np.ndarray, best: int) -> np.ndarray:
    """Indexes of the rows that may be among the ``best`` nearest to ``query``; all are rotated unit vectors."""
    if len(rows) <= 4 * best:
        return np.arange(len(rows))
    dims, first = rows.shape[1], min(len(rows), max(64, 4 * best))
    limit = np.partition(((rows[:first] - query) ** 2).sum(axis=1), best - 1)[best - 1]
    left, distance = np.arange(len(rows)), np.zeros(len(rows))
    for start in range(0, dims, BLOCK):
        stop = min(start + BLOCK, dims)
        distance = distance + ((rows[left, start:stop] - query[start:stop]) ** 2).sum(axis=1)
        slack = (1 + PATIENCE / np.sqrt(stop)) ** 2 if stop < dims else 1 + 1e-9
        near = distance * dims / stop <= limit * slack + 1e-12
        left, distance = left[near], distance[near]
    return left


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero or hold null, NaN or infinite components.

    Vectors of another length than most have no cosine with them and are left out too.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "coalesce(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0), false)").distinct())
    common = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.where(F.size("embedding") == (common.dims if common else 0))


def lists_needed(asked: DataFrame, held: DataFrame, centres: np.ndarray, best: int) -> int:
    """How many lists a query must search for the share ``RECALL`` of its ``best`` nearest.

    Some of ``asked`` (embedding) are compared with all of ``held`` (embedding, list), both without repeats.
    """
    share = F.pmod(F.xxhash64("embedding"), F.lit(max(1, asked.count() // TRIED)))
    tried = asked.where(share == 0).select("embedding").toPandas()["embedding"]
    if not len(tried):
        return 1
    tried = unit(np.stack(tried))
    shared = held.sparkSession.sparkContext.broadcast(tried)

    def compare(batches):
        queries = shared.value
        score, lists = np.full((len(queries), best + 1), -np.inf), np.zeros((len(queries), best + 1), dtype=np.int32)
        for batch in batches:
            own = np.broadcast_to(batch.column("list").to_numpy(), (len(queries), batch.num_rows))
            score = np.hstack([score, queries @ unit(matrix(batch.column("embedding"))).T])
            top = np.argpartition(score, -best - 1, axis=1)[:, -best - 1:]
            score, lists = np.take_along_axis(score, top, axis=1), np.take_along_axis(np.hstack([lists, own]), top, axis=1)
        query, k = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score[query, k]), pa.array(lists[query, k])],
                                         names=["query", "score", "list"])

    compared = map_batches(held.select("embedding", "list"), compare, "query long, score double, list int")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "list"))
    # The nearest of all is the query itself.
    found = compared.withColumn("n", rank).where(F.col("n").between(2, best + 1)).select("query", "list").collect()
    near = tried @ centres.T
    places = sorted(int((near[r.query] > near[r.query, r.list]).sum()) for r in found)
    return places[int(np.ceil(RECALL * len(places))) - 1] + 1 if places else 1


def nearest(vectors: DataFrame, is_query: str, best: int = 5, probes: int = 20, asked_at_once: int = ASKED) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``best`` nearest found for every vector that ``is_query`` selects.

    ``vectors`` has vec_id and embedding. A query's own row is no candidate.
    Score is the cosine of the original vectors; ties go to the smaller vec_id.
    Equal vectors are searched once and found together. ``probes`` lists are
    searched at least, and more where true neighbours lie in more.
    """
    rows = stored(usable(vectors), "vector-rows")
    # The ids that can matter for equal vectors: the first few, and one more for the query's own.
    few = (rows.withColumn("n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("n") <= best + 1)
           .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    distinct = stored(few, "vector-distinct")
    count = distinct.count()
    queries = rows.where(is_query)
    asked = stored(queries.groupBy("embedding").agg(F.min("vec_id").alias("query")), "vector-queries")
    share = F.pmod(F.xxhash64("embedding"), F.lit(max(1, 2 * count // SAMPLE)))
    sample = distinct.where(share == 0).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    if not count:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score")
    sample = unit(np.stack(sample))
    lists = int(min(max(1, count // LIST_SIZE), MOST_LISTS, len(sample)))
    centres = fit_centres(sample, lists)
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((sample.shape[1],) * 2))[0]
    shared = rows.sparkSession.sparkContext.broadcast((centres, rotation))

    def assign(to: int):
        def lists_of(batches):
            for batch in batches:
                near = unit(matrix(batch.column("embedding"))) @ shared.value[0].T
                chosen = np.argsort(-near, axis=1, kind="stable")[:, :to].astype(np.int32)
                yield batch.append_column("lists", pa.array(list(chosen), pa.list_(pa.int32())))
        return lists_of

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query": [], "ids": [], "score": []}
        if left.num_rows and right.num_rows:
            wanted, held = matrix(left.column("embedding")), matrix(right.column("embedding"))
            units, ids = unit(held), right.column("ids").to_pylist()
            turned, first = units @ shared.value[1], np.array([i[0] for i in ids])
            for name, query in zip(left.column("query").to_pylist(), unit(wanted)):
                near = scan(query @ shared.value[1], turned, best + 1)
                score = units[near] @ query
                for k in np.lexsort((first[near], -score))[:best + 1]:
                    found["query"].append(name)
                    found["ids"].append(ids[near[k]])
                    found["score"].append(float(score[k]))
        return pa.table(found, schema=pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    held = map_batches(distinct, assign(1), "embedding array<double>, ids array<long>, lists array<int>")
    held = stored(held.select("embedding", "ids", F.get("lists", F.lit(0)).alias("list")), "vector-lists")
    probes = min(max(probes, lists_needed(asked, held, centres, best)), lists) if lists > probes else lists
    # A long list is dealt to several tasks, and its queries go to each of them.
    parts = stored(held.groupBy("list").agg(F.ceil(F.count("*") / (10 * LIST_SIZE)).cast("int").alias("parts")), "vector-parts")
    held = held.join(parts, "list").select(
        "embedding", "ids", "list", F.pmod(F.xxhash64("embedding"), F.col("parts")).cast("int").alias("part"))
    asking = map_batches(asked, assign(probes), "embedding array<double>, query long, lists array<int>")
    asking = stored(asking.select("embedding", "query", F.explode("lists").alias("list")), "vector-asking")
    # So are the queries of a list that many ask for; each of their shares meets the whole list.
    shares = asking.groupBy("list").agg(F.ceil(F.count("*") / asked_at_once).cast("int").alias("shares"))
    asking = (asking.join(parts, "list").join(shares, "list")
              .select("embedding", "query", "list", F.pmod(F.xxhash64("query"), F.col("shares")).cast("int").alias("share"),
                      F.explode(F.expr("sequence(0, parts - 1)")).alias("part")))
    held = held.join(shares, "list").select("embedding", "ids", "list", "part",
                                            F.explode(F.expr("sequence(0, shares - 1)")).alias("share"))
    place = ["list", "part", "share"]
    found = (asking.groupBy(*place).cogroup(held.groupBy(*place))
             .applyInArrow(search, "query long, ids array<long>, score double"))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), F.get("ids", F.lit(0)))
    found = stored(found.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= best + 1)
                   .select("query", F.explode("ids").alias("vec_id"), "score"), "vector-found")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (queries.join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query").join(found, "query")
            .where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))
