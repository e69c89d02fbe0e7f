"""Map tables: per-area responses joined to outline vertices, and a projection.

Responses are aggregated to one row per area before they meet the vertices,
so the join can never multiply a vertex; the vertex side keeps its own
partitioning and the small response side is broadcast when Spark's adaptive
execution finds it small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.sources.tables import stored


def with_group_count(df: DataFrame, count_of: str, by: str, out: str = "count_event") -> DataFrame:
    """Every row with the number of non-null `count_of` values in its group of
    `by` (null is a group of its own). Aggregate, then join back null-safely."""
    counts = stored(df.groupBy(by).agg(F.count(count_of).cast("bigint").alias(out)).withColumnRenamed(by, "_g"))
    return df.join(counts, df[by].eqNullSafe(counts["_g"]), "left").drop("_g")


def count_by_area(df: DataFrame, area: str, count_of: str, out: str = "count_event") -> DataFrame:
    """One row per value of `area` (null a level) with the number of non-null
    `count_of` values."""
    return df.groupBy(area).agg(F.count(count_of).cast("bigint").alias(out))


def join_map_response(
    vertices: DataFrame,
    response: DataFrame,
    map_id: str,
    resp_id: str,
    values: Sequence[str],
) -> DataFrame:
    """Every vertex exactly once, with the response values of its area (exact
    match of map_id to resp_id) or nulls. The response must hold one row per
    area; that is checked by reducing it to one row per area first."""
    one = response.where(F.col(resp_id).isNotNull()).groupBy(resp_id).agg(*[F.first(v, ignorenulls=True).alias(v) for v in values])
    one = one.withColumnRenamed(resp_id, "_area")
    return vertices.join(one, vertices[map_id] == one["_area"], "left").drop("_area")


def project_albers(
    vertices: DataFrame,
    lat: str = "lat",
    lon: str = "long",
    parallels: tuple[float, float] | None = None,
    origin: tuple[float, float] | None = None,
) -> DataFrame:
    """Albers equal-area conic on the unit sphere; adds x and y, drops lat and long.

    Without parallels and origin, they come from the data's extent [a, b] x
    [c, e]: parallels a + (b - a) / 4 and b - (b - a) / 4, origin at the
    centre. The extent is one aggregate row read on the driver (four numbers);
    the projection itself runs on the executors as column arithmetic."""
    if parallels is None or origin is None:
        ext = vertices.agg(F.min(lat), F.max(lat), F.min(lon), F.max(lon)).first()
        a, b, c, e = (float(x) for x in ext)
        if parallels is None:
            parallels = (a + (b - a) / 4.0, b - (b - a) / 4.0)
        if origin is None:
            origin = ((a + b) / 2.0, (c + e) / 2.0)
    p1, p2 = (math.radians(p) for p in parallels)
    lat0, lon0 = (math.radians(o) for o in origin)
    n = (math.sin(p1) + math.sin(p2)) / 2.0
    k = math.cos(p1) ** 2 + 2 * n * math.sin(p1)
    rho0 = math.sqrt(k - 2 * n * math.sin(lat0)) / n
    rho = F.sqrt(F.lit(k) - F.lit(2 * n) * F.sin(F.radians(F.col(lat)))) / F.lit(n)
    theta = F.lit(n) * (F.radians(F.col(lon)) - F.lit(lon0))
    return vertices.withColumns({"x": rho * F.sin(theta), "y": F.lit(rho0) - rho * F.cos(theta)}).drop(lat, lon)
