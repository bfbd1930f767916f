"""Compute the compact cluster around each site's building, for any number of sites in a single run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.geo import CENTRE_COLUMNS, POSITION
from tallyline.operators.anchored import anchor_positions
from tallyline.operators.lookup import filter_by_keys
from tallyline.operators.splitting import SplitRule, subdivide_around_anchors
from tallyline.scratch import materialize


def compute_site_clusters(
    points: DataFrame, sites: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Return each site's cluster extent, as if processed alone, and the number of members with its postal code.

    A site whose building has no matching point gets nulls and does not affect the other sites.
    """
    building_positions = anchor_positions(
        filter_by_keys(points, sites, ["building_id"])
    )
    anchors = materialize(building_positions.select("building_id", "position.*"))
    members = materialize(
        subdivide_around_anchors(points.select("postal_code", *POSITION), anchors, rule)
    )
    extents = members.groupBy("cluster_path", *CENTRE_COLUMNS).agg(
        F.regexp_count("cluster_path", F.lit(r"\.")).alias("passes"),
        F.max("distance_km").alias("radius_km"),
        F.count("*").alias("buildings"),
    )
    anchor_paths = (
        members.join(anchors, list(POSITION), "left_semi")
        .select(*POSITION, "cluster_path")
        .distinct()
    )
    clusters = (
        anchors.join(anchor_paths, list(POSITION))
        .join(extents, "cluster_path")
        .drop(*POSITION)
    )
    postal_code_counts = members.groupBy("cluster_path", "postal_code").count()
    enriched_sites = sites.join(clusters, "building_id", "left").join(
        postal_code_counts, ["cluster_path", "postal_code"], "left"
    )
    matching_count = F.when(F.isnotnull("cluster_path"), F.zeroifnull("count")).alias(
        "matching_buildings"
    )
    return enriched_sites.select(
        "site_id", "passes", *CENTRE_COLUMNS, "radius_km", "buildings", matching_count
    )
