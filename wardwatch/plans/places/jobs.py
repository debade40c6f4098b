"""Job entry points that run the spatial analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.plans.places import clusters, geocoding, nearby, sites
from wardwatch.sources.tables import read_accidents, read_requests


def requests_after_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests created within 100 m of each accident in the following 24 hours."""
    requests = read_requests(spark, data_dir)
    accidents = read_accidents(spark, data_dir)
    return nearby.requests_after_accidents(requests, accidents)


def accidents_near_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per topic, how often accidents occur within 30 m of an open request."""
    requests = read_requests(spark, data_dir)
    accidents = read_accidents(spark, data_dir)
    return nearby.accidents_near_open_requests(requests, accidents)


def accident_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot spots and corridors of adjacent grid cells with high accident counts."""
    return clusters.accident_corridors(read_accidents(spark, data_dir))


def duplicate_request_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate requests: same topic, within 50 m and 24 hours of one another."""
    return clusters.duplicate_request_groups(read_requests(spark, data_dir))


def geocode_unplaced_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode requests without valid coordinates from their street address or intersection."""
    return geocoding.geocode_unplaced(read_requests(spark, data_dir))


def response_unit_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose twelve standby sites by k-means clustering of past accident locations."""
    return sites.response_unit_sites(read_accidents(spark, data_dir))
