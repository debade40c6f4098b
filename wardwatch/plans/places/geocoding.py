"""Geocode requests without coordinates by address, using located requests as reference data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.geo import is_valid_position
from wardwatch.functions.text import normalize_address
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.quantiles import cumulative_counts, median
from wardwatch.sources.scratch import leaves_only_its_result, materialize

STREET_ADDRESS_PATTERN = r"(?s)^([0-9]{1,9}) (.+)\z"
COORDINATE_COLUMNS = ("longitude", "latitude")
# Coordinates of a high-volume location are counted in buckets about one meter wide.
BAND_DEGREES = 1e-5


@leaves_only_its_result
def geocode_unplaced(requests: DataFrame) -> DataFrame:
    """Geocode each request that lacks valid coordinates and report the ``method`` used.

    A known address (``house``) or intersection (``corner``) gets the median of its reported
    coordinates. Other addresses are interpolated (``between``) from the nearest known house numbers
    on the same street, if both a lower and a higher one exist. Otherwise the method is ``none``.
    """
    has_position = is_valid_position(*COORDINATE_COLUMNS).eqNullSafe(True)
    keyed_requests = requests.withColumn("place", _location_key())
    unlocated_requests = keyed_requests.filter(~has_position).select(
        "case_summary", "case_created_dttm", "incident_address_1", "place"
    )
    has_key = F.col("place.kind") != "none"
    keys_to_geocode = (
        unlocated_requests.filter(has_key)
        .select("place", F.lit(True).alias("wanted"))
        .distinct()
    )
    locations = _compute_median_coordinates(
        keyed_requests.filter(has_position & has_key)
    ).join(keys_to_geocode, "place", "full")
    geocoded = materialize(
        _with_interpolation(locations).filter("wanted").drop("wanted")
    )
    return (
        lookup_join(unlocated_requests, geocoded, ["place"], "left")
        .drop("place")
        .fillna("none", "method")
    )


def _location_key() -> Column:
    """Build a join key from street and house number, or sorted cross streets. No field is null."""

    def build_key(
        kind: str,
        street: Column | str,
        cross_street: Column | str,
        number: Column | int,
    ):
        fields = {
            "kind": kind,
            "street": street,
            "crossing": cross_street,
            "number": number,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    address = normalize_address("incident_address_1")
    number, street = (
        F.regexp_extract(address, STREET_ADDRESS_PATTERN, group) for group in (1, 2)
    )
    street_1, street_2 = (
        normalize_address(f"incident_intersection_{index}") for index in (1, 2)
    )
    intersection_key = build_key(
        "corner", F.least(street_1, street_2), F.greatest(street_1, street_2), 0
    )
    return (
        F.when(
            address.rlike(STREET_ADDRESS_PATTERN),
            build_key("house", street, "", number.try_cast("int")),
        )
        .when(street_1.isNotNull() & street_2.isNotNull(), intersection_key)
        .otherwise(build_key("none", "", "", 0))
    )


def _compute_median_coordinates(located_requests: DataFrame) -> DataFrame:
    coordinates = located_requests.unpivot(
        "place", list(COORDINATE_COLUMNS), "axis", "degrees"
    )
    counts = cumulative_counts(
        coordinates, ["place", "axis"], F.col("degrees"), BAND_DEGREES
    )
    medians = counts.groupBy("place", "axis").agg(median().alias("degrees"))
    return (
        medians.groupBy("place").pivot("axis", list(COORDINATE_COLUMNS)).max("degrees")
    )


def _with_interpolation(locations: DataFrame) -> DataFrame:
    """Interpolate missing coordinates for distinct locations.

    Each window partition covers one street, with one row per house number.
    """
    number = F.col("place.number")
    has_position = F.col("longitude").isNotNull()
    street_window = Window.partitionBy("place.kind", "place.street", "place.crossing")
    reference_point = F.when(
        has_position, F.struct(number.alias("number"), *COORDINATE_COLUMNS)
    )
    lower, higher = (
        F.last(reference_point, ignorenulls=True).over(street_window.orderBy(order))
        for order in (number.asc(), number.desc())
    )
    with_neighbors = locations.withColumns({"lower": lower, "higher": higher})
    lower, higher = F.col("lower"), F.col("higher")
    fraction = F.try_divide(
        number - lower["number"], higher["number"] - lower["number"]
    )
    return with_neighbors.select(
        "place",
        "wanted",
        F.when(has_position, F.col("place.kind"))
        .when(fraction.isNotNull(), "between")
        .alias("method"),
        *(
            F.coalesce(
                axis, lower[axis] + fraction * (higher[axis] - lower[axis])
            ).alias(output_col)
            for axis, output_col in zip(
                COORDINATE_COLUMNS, ("filled_longitude", "filled_latitude")
            )
        ),
    )
