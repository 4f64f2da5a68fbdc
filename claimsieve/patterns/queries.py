"""Billing pattern analysis queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import clusters
from claimsieve.operators.arrays import axis_names
from claimsieve.operators.neighbours import neighbour_distances
from claimsieve.patterns import clustering, peers, validation
from claimsieve.sources.tables import read_table

_PRINCIPAL_AXES = axis_names(clustering.COMPONENTS)
_SCALED_AXES = axis_names(clustering.COMPONENTS, "z")


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each provider's revenue mix onto three principal components."""
    return clustering.principal_coordinates(read_table(spark, data_dir, "claims"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the PCA coordinates to zero mean and unit variance, so ``eps`` is scale-independent."""
    points = clustering.pattern_points(read_table(spark, data_dir, "claims"))
    return points.frame.select("provider_id", *_SCALED_AXES)


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers by billing pattern with DBSCAN, labelling unclustered ones as noise."""
    labelled = clustering.pattern_clusters(read_table(spark, data_dir, "claims"))
    return labelled.select("provider_id", "cluster_id", "point_kind")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, centroid and radius of each billing pattern cluster."""
    labelled = clustering.pattern_clusters(read_table(spark, data_dir, "claims"))
    profiles = clusters.cluster_profiles(labelled, _PRINCIPAL_AXES)
    return profiles.withColumnRenamed("n_points", "n_providers")


def nearest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's nearest cluster and its distance relative to that cluster's spread."""
    with_nearest = clustering.pattern_map(read_table(spark, data_dir, "claims"))
    return with_nearest.where("nearest_id IS NOT NULL").select(
        "provider_id", "nearest_id", "distance", "relative_distance"
    )


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's peer groups: overall, by declared specialism and by learned cluster."""
    return peers.peer_groups(read_table(spark, data_dir, "claims"))


def cluster_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster and outlier counts across neighbourhood radii."""
    return clustering.radius_sweep(read_table(spark, data_dir, "claims"))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each billing pattern's isolation by the distance to its four nearest neighbours."""
    points = clustering.pattern_points(read_table(spark, data_dir, "claims"))
    return neighbour_distances(
        points.frame, "provider_id", _SCALED_AXES, k=clustering.MIN_SAMPLES - 1
    )


def peer_group_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the separation of learned peer groups and their agreement with the specialisms."""
    return validation.validate_peer_groups(read_table(spark, data_dir, "claims"))
