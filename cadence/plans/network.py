"""The co-credit network: communities of artists and genre suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.dedup import first_n_per_group
from cadence.operators.graph import connected_components
from cadence.operators.relational import splittable_join
from cadence.plans.reports import collaboration_pairs
from cadence.session import cut_lineage


def collaboration_components(staging_tracks: DataFrame) -> DataFrame:
    """Each credited artist with its community: the smallest id linked to it by co-credits."""
    nodes = staging_tracks.select(F.explode("artists_ids_array").alias("node"))
    pairs = collaboration_pairs(staging_tracks).select(F.col("artist_a").alias("a"),
                                                       F.col("artist_b").alias("b"))
    comp = connected_components(nodes, pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("component_id"), "component_size")


PRIOR_WEIGHTS = [1, 3, 10, 30, 100, 300, 1000]


def genre_suggestions(credits: DataFrame, genre_pairs: DataFrame, top_n: int = 3,
                      targets: DataFrame | None = None) -> DataFrame:
    """Suggested genres for credited artists that have none, from artists they share credits with.

    ``credits`` has one row per track or album with its ``artists_ids_array``.
    A genre's score is a smoothed share of the co-credited artists that hold
    it: (holders + weight x the genre's share of all artists) / (co-credited
    artists + weight). The weight is the one of ``PRIOR_WEIGHTS`` that finds a
    right genre for the most artists whose genres are known, so links count
    for as much as they tell. Artists without a link to a genre holder get no
    row. ``targets`` (``artist_id``) defaults to every artist without genres.
    """
    pairs = collaboration_pairs(credits)
    links = (pairs.select(F.col("artist_a").alias("artist_id"), F.col("artist_b").alias("neighbour"), "shared_tracks")
             .unionByName(pairs.select(F.col("artist_b").alias("artist_id"), F.col("artist_a").alias("neighbour"),
                                       "shared_tracks")))
    held = genre_pairs.select("artist_id", "genre")
    holders = held.select("artist_id").distinct()
    prior = held.groupBy("genre").agg((F.count(F.lit(1)) / holders.select(F.count(F.lit(1))).scalar()).alias("prior"))
    # top_n genre names, the candidates that every linked artist has.
    common = [r.genre for r in prior.orderBy(F.desc("prior"), "genre").limit(top_n).collect()]
    by_neighbour = held.groupBy(F.col("artist_id").alias("neighbour")).agg(F.collect_set("genre").alias("genres"))
    found = splittable_join(links, by_neighbour, "neighbour")
    # Each link adds itself to its neighbour's genres, and nothing to the common ones.
    votes = F.concat(F.transform("genres", lambda g: F.struct(g.alias("genre"), F.lit(1).alias("vote"))),
                     F.transform(F.array(*map(F.lit, common)).cast("array<string>"),
                                 lambda g: F.struct(g.alias("genre"), F.lit(0).alias("vote"))))
    counted = (found.select("artist_id", "shared_tracks", F.explode(votes).alias("v")).groupBy("artist_id", "v.genre")
               .agg(F.sum("v.vote").alias("neighbours"), F.sum(F.col("v.vote") * F.col("shared_tracks")).alias("shared")))
    linked = found.groupBy("artist_id").agg(F.count(F.lit(1)).alias("linked"))
    candidates = cut_lineage(counted.join(prior, "genre").join(linked, "artist_id"))

    def ranked(rows, group):
        score = (F.col("neighbours") + F.col("weight") * F.col("prior")) / (F.col("linked") + F.col("weight"))
        return first_n_per_group(rows.withColumn("score", score), group, [F.desc("score"), F.asc("genre")], top_n)

    trials = candidates.join(holders, "artist_id", "left_semi").withColumn(
        "weight", F.explode(F.array(*map(F.lit, PRIOR_WEIGHTS))))
    best = (ranked(trials, ["artist_id", "weight"]).join(held, ["artist_id", "genre"], "left_semi")
            .groupBy("weight").agg(F.countDistinct("artist_id").alias("right")).orderBy(F.desc("right"), "weight").first())
    chosen = candidates.withColumn("weight", F.lit(best.weight if best else PRIOR_WEIGHTS[0]))
    wanted = (chosen.join(holders, "artist_id", "left_anti") if targets is None
              else chosen.join(targets.select("artist_id"), "artist_id", "left_semi"))
    return ranked(wanted, ["artist_id"]).select("artist_id", F.col("rank").cast("int"), "genre", "score",
                                                F.col("shared").alias("shared_credits"), "neighbours")


def _components_sql():
    from cadence.plans.staging import with_staging_sql
    return with_staging_sql("""
SELECT c.node AS artist_id, c.comp AS component_id, s.component_size
FROM (SELECT node, min(comp) AS comp FROM reach GROUP BY node) c
JOIN (SELECT comp, count(*) AS component_size
      FROM (SELECT node, min(comp) AS comp FROM reach GROUP BY node) GROUP BY comp) s
  ON s.comp = c.comp""", """
credits AS (SELECT DISTINCT id, unnest(artists_ids_array) AS node FROM staging_tracks),
links AS (SELECT DISTINCT a.node AS a, b.node AS b FROM credits a JOIN credits b
          ON a.id = b.id AND a.node <> b.node),
reach(node, comp) AS (
  SELECT DISTINCT node, node FROM credits
  UNION
  SELECT l.b, r.comp FROM reach r JOIN links l ON l.a = r.node)""").replace("WITH ", "WITH RECURSIVE ", 1)


COLLABORATION_COMPONENTS_SQL = _components_sql()
