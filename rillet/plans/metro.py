"""Metro systems: which lines run in cities with an open track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A track whose closure starts with this marker is still open.
OPEN_TRACK_MARKER = "999999"


def operating_lines(cities: DataFrame, lines: DataFrame, tracks: DataFrame) -> DataFrame:
    """Distinct line names of lines in cities that have at least one open track.

    cities: (city_id); lines: (city_id, line_name); tracks: (city_id, closure).
    Lines are joined to their city, then kept by a semi join against the
    cities with an open track, so many tracks never multiply a line.
    """
    open_cities = tracks.where(F.col("closure").startswith(OPEN_TRACK_MARKER)).select("city_id").distinct()
    in_city = lines.join(cities.select("city_id").distinct(), "city_id", "inner")
    return in_city.join(open_cities, "city_id", "left_semi").select("line_name").distinct()
