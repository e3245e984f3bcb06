"""Clusters around centres: nothing is in a cluster with whose centre it isn't linked.

Connected components chain unlike things together.  Here the sets with the most links
become centres, as long as they aren't linked to a centre before them, and every other set
joins the nearest centre that it is linked to.

Equal sets have the same links, so only one of them takes part, weighted by their number.
Centres are found in rounds: a set without an undecided linked set before it is decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelink.operators.clusters import both_directions
from profilelink.session import materialize


def choose_centers(order: DataFrame, links: DataFrame) -> DataFrame:
    """(id): the centres among ids that come in the order of ``place``, one struct or number per id.

    ``links`` holds (entity, other) in both directions.
    """
    places = order.select(F.col("id").alias("other"), F.col("place").alias("other_place"))
    earlier = links.join(order.withColumnRenamed("id", "entity"), "entity").join(places, "other").filter("other_place < place")
    earlier = materialize(earlier.select("entity", "other"), "earlier-links")  # links to ids that come before
    undecided = materialize(order.select("id"), "undecided")
    centers = undecided.limit(0)
    while not undecided.isEmpty():
        waiting = earlier.select(F.col("entity").alias("id")).distinct()
        new = materialize(undecided.join(waiting, "id", "left_anti"), "new-centers")
        centers = centers.unionByName(new)
        beaten = earlier.join(new.withColumnRenamed("id", "other"), "other", "left_semi").select("entity").distinct()
        beaten = materialize(beaten, "beaten")
        undecided = materialize(undecided.join(new, "id", "left_anti").join(beaten.withColumnRenamed("entity", "id"), "id", "left_anti"), "undecided")
        earlier = materialize(earlier.join(beaten, "entity", "left_anti").join(beaten.withColumnRenamed("entity", "other"), "other", "left_anti"), "earlier-links")
    return centers


def center_clusters(rep_links: DataFrame, reps: DataFrame, members: DataFrame) -> DataFrame:
    """(entity, center, distance, n_members) from links between distinct sets (see ``simjoin``).

    Entities are taken by number of linked entities, most first, then by name; of several
    linked centres at the least distance, the one that comes first counts.
    """
    links = both_directions(rep_links, "rep1", "rep2").select("entity", "other")
    copies = reps.select(F.col("rep").alias("other"), "copies")
    linked = links.join(copies, "other").groupBy(F.col("entity").alias("rep")).agg(F.sum("copies").alias("n_linked"))
    degree = F.col("copies") - 1 + F.coalesce("n_linked", F.lit(0))
    order = materialize(reps.join(linked, "rep", "left").select(F.col("rep").alias("id"), F.struct((-degree).alias("n"), F.col("rep")).alias("place")), "order")
    centers = materialize(choose_centers(order, links).join(order, "id"), "centers")

    near = rep_links.select(F.col("rep1").alias("rep"), F.col("rep2").alias("id"), "distance").unionByName(
        rep_links.select(F.col("rep2").alias("rep"), F.col("rep1").alias("id"), "distance"))
    best = near.join(centers, "id").groupBy("rep").agg(F.min(F.struct("distance", "place", "id")).alias("best"))
    joined = best.join(centers.select(F.col("id").alias("rep")), "rep", "left_anti").select("rep", F.col("best.id").alias("center"), "best.distance")
    own = centers.select(F.col("id").alias("rep"), F.col("id").alias("center"), F.lit(0.0).alias("distance"))
    assigned = materialize(own.unionByName(joined), "center-of-set")
    sizes = assigned.join(reps.select("rep", "copies"), "rep").groupBy("center").agg(F.sum("copies").alias("n_members"))
    return members.join(assigned, "rep").join(sizes, "center").select("entity", "center", "distance", "n_members")
