"""Components, genre suggestions, sketches and the explicit-flag model,
checked against brute force, exact counts and held-out data."""

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cadence import jobs
from cadence.operators.graph import connected_components
from cadence.plans import learning, network
from cadence.plans.dims import genre_pairs
from tests.oracle import duck

CREDITS_SQL = """
SELECT DISTINCT id AS track_id, unnest(artists_ids_array) AS artist_id FROM staging_tracks"""


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_made_up_graph(spark):
    # A long chain (needs several rounds), a star, a triangle and a lone node.
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]
    star = [("s0", f"s{i}") for i in range(1, 9)]
    edges = chain + star + [("t1", "t2"), ("t2", "t3"), ("t3", "t1")]
    nodes = sorted({n for e in edges for n in e} | {"lone"})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "a string, b string")).collect()
    want = _union_find(nodes, edges)
    assert {r.node: r.component for r in got} == {n: c for n, (c, _) in want.items()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_collaboration_components_brute_force(spark, request, which):
    from cadence.plans.staging import with_staging_sql
    base = request.getfixturevalue(which)
    rows = duck(base).sql(with_staging_sql(CREDITS_SQL)).fetchall()
    by_track = {}
    for t, a in rows:
        by_track.setdefault(t, set()).add(a)
    nodes = {a for _, a in rows}
    edges = [(a, b) for s in by_track.values() for a in s for b in s if a < b]
    want = _union_find(nodes, edges)
    got = jobs.collaboration_components(spark, base).collect()
    assert {r.artist_id: (r.component_id, r.component_size) for r in got} == want


def test_approx_distinct_tracks_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).sql("""
        SELECT a.id, count(DISTINCT t.id) FROM (SELECT id, unnest(artist) AS a FROM track_records) t
        WHERE a.id IS NOT NULL GROUP BY a.id""").fetchall())
    got = {r.artist_id: r.approx_tracks for r in jobs.approx_distinct_tracks_per_artist(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_duration_quantile_ranks(spark, sf001):
    from cadence.plans.staging import with_staging_sql
    rows = duck(sf001).sql(with_staging_sql("""
        SELECT DISTINCT id, unnest(artists_ids_array) AS a, duration_ms FROM staging_tracks""")).fetchall()
    per = {}
    for _, a, d in rows:
        per.setdefault(a, []).append(d)
    got = jobs.approx_duration_quantiles(spark, sf001).collect()
    assert {r.artist_id for r in got} == set(per)
    for r in got:
        values = sorted(per[r.artist_id])
        n = len(values)
        assert r.tracks == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_credited_artists(spark, sf001):
    con = duck(sf001)
    n = con.sql("SELECT count(*) FROM track_records").fetchall()[0][0]
    exact = dict(con.sql("""
        SELECT a, count(*) FROM (
          SELECT unnest(list_distinct(list_transform(artist, lambda x: x.id))) AS a FROM track_records)
        WHERE a IS NOT NULL GROUP BY a""").fetchall())
    got = jobs.approx_top_credited_artists(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, min(20, len(exact)) + 1))
    twentieth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for r in got:
        assert abs(r.approx_rows - exact[r.artist_id]) <= 0.01 * n
    missing = set(sorted(exact, key=lambda k: -exact[k])[:20]) - {r.artist_id for r in got}
    assert all(abs(exact[k] - twentieth) <= 0.02 * n for k in missing)


def test_genre_suggestions_match_the_commonest_genres_on_held_out_artists(spark, data_root):
    m = jobs._models(spark, os.path.join(data_root, "sf0.1"))
    pairs = genre_pairs(m["staging_artists"])
    hold = pairs.select("artist_id").distinct().where(F.pmod(F.xxhash64("artist_id"), F.lit(5)) == 0)
    train = pairs.join(hold, "artist_id", "left_anti")
    sug = network.genre_suggestions(m["staging_tracks"], train, 3, targets=hold)
    common = [r.genre for r in train.groupBy("genre").count().orderBy(F.desc("count"), "genre").limit(3).collect()]
    suggested = sug.select("artist_id").distinct()
    hits = sug.join(pairs, ["artist_id", "genre"], "left_semi").select("artist_id").distinct().count()
    base = pairs.join(suggested, "artist_id").where(F.col("genre").isin(common)).select("artist_id").distinct().count()
    # The genres of co-credited artists are independent in these tables, so the commonest are the best guess.
    assert suggested.count() > 0.9 * hold.count() and hits >= 0.95 * base


def test_genre_suggestions_follow_links_that_tell(spark):
    # Ten circles of artists with a genre each; the last artist of a circle has none, and "alone" no links.
    credits = spark.createDataFrame([([f"a{c}-{i}", f"a{c}-{j}"],) for c in range(10) for i in range(6)
                                     for j in range(i)] + [(["alone"],), (None,)], "artists_ids_array array<string>")
    known = spark.createDataFrame([(f"a{c}-{i}", f"genre {c}") for c in range(10) for i in range(5)],
                                  "artist_id string, genre string")
    first = network.genre_suggestions(credits, known).where("rank = 1").collect()
    assert {r.artist_id: r.genre for r in first} == {f"a{c}-5": f"genre {c}" for c in range(10)}
    assert network.genre_suggestions(credits, known.limit(0)).count() == 0


def test_explicit_model_held_out(spark, data_root):
    m = jobs._models(spark, os.path.join(data_root, "sf0.1"))
    data = learning.with_credit_rate(learning.track_features(m["staging_tracks"], m["staging_albums"]))
    model = learning.explicit_model_pipeline().fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    acc, rate = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")),
                           F.avg("label")).first()
    assert auc > 0.5
    assert acc >= max(rate, 1 - rate) - 0.01
    out = jobs.explicit_flag_model(spark, os.path.join(data_root, "sf0.1"))
    assert out.columns == ["track_id", "explicit", "predicted", "probability"]
    # Predictions come from the stored features, not from staging the records once more.
    assert not [file for file in out.inputFiles() if "_records.parquet" in file]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_collaboration_components_recursive_sql(spark, request, which):
    from tests.oracle import assert_matches
    base = request.getfixturevalue(which)
    assert_matches(jobs.collaboration_components(spark, base), duck(base),
                   network.COLLABORATION_COMPONENTS_SQL)
