"""Geographic operators: exact nearest site by grid join, bounding-box filter, rescaling.

Nearest site
------------
Sites are bucketed into square lat/lon grid cells and copied into the 3 x 3
block of cells around their own. Every cell has one row with the list of these
sites, so a plain equi-join on a point's own cell gives it all sites of its
neighbourhood. The minimum of ``(distance, key)`` over the list is the
candidate; no rows are made for pairs and none are grouped by point. In the
list, sites are gathered in small clusters, each led by one of them. A point is
measured against the leaders first, and then only against the clusters that can
hold a closer site, so its cost does not grow with the density of the sites. Of sites
at one position only the one with the smallest key can be the answer, so the
others are left out before. A candidate is accepted only
if it is closer (by a safety margin) than the point's distance to the edge
of the neighbourhood box, which bounds the distance to every site outside
it; the rest retry on coarser grids. Points that no grid settles are paired
with every site, so the answer is exact without any radius limit. Each
level's result is pinned in the checkpoint folder, so the settled and the
retried points come from a single evaluation, and the loop stops as soon as
no point is left.

The finest cell is about twice the mean site spacing, measured over the
central 90% of the sites in each direction, and each coarser level is four
times larger. Clusters are at most as large as the cells of the next finer level.

The lists are broadcast when they hold fewer sites than a checked bound, and
then the points are never shuffled; otherwise the join is a shuffle join and
adaptive execution splits hot cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.functions.cleaning import sphere_distance_m
from stormlake.session import pin

EARTH_RADIUS_M = 6371000.0
DEFAULT_LEVELS = None  # derived from the site density
LEVEL_FACTOR = 4.0
COARSEST_CELL_DEG = 20.0
BROADCAST_SITE_ROWS = 4_000_000
MARGIN_M = 1.0


def _key_order(keys: list[str]) -> list[Column]:
    """Struct fields that sort keys ascending with nulls last."""
    out = []
    for k in keys:
        out += [F.col(k).isNull().alias(f"_null_{k}"), F.col(k).alias(k)]
    return out


def _edge_radius_m(lat: Column, lon: Column, g: float) -> Column:
    """Lower bound on the distance from a point to anything outside its 3 x 3 cell block."""
    ci = F.floor(lat / g)
    cj = F.floor(lon / g)
    lat_lo, lat_hi = (ci - 1) * g, (ci + 2) * g
    lon_lo, lon_hi = (cj - 1) * g, (cj + 2) * g
    to_parallel = F.least(F.radians(lat - lat_lo), F.radians(lat_hi - lat))
    coslat = F.cos(F.radians(lat))
    to_meridian = F.least(
        F.asin(coslat * F.sin(F.radians(lon - lon_lo))), F.asin(coslat * F.sin(F.radians(lon_hi - lon)))
    )
    wraps = (lat_lo < -90) | (lat_hi > 90) | (lon_lo < -180) | (lon_hi > 180)
    return F.when(wraps, F.lit(0.0)).otherwise(F.lit(EARTH_RADIUS_M) * F.least(to_parallel, to_meridian))


def _neighbourhoods(sites: DataFrame, g: float, part: float) -> DataFrame:
    """For every cell with sites in or next to it, the clusters of these sites.

    A cluster holds the ``sites`` of a square of ``part`` degrees in a cell, the one
    that ``leads`` it, and its ``reach``: how far the others are from that one.
    """
    square = [F.floor(F.col(c) / size).alias(name) for size, names in ((g, ("_ci", "_cj")), (part, ("_si", "_sj"))) for c, name in zip(("_slat", "_slon"), names)]
    clusters = sites.groupBy(*square).agg(F.collect_list(F.struct(*sites.columns)).alias("sites"))
    leads = F.col("sites")[0]
    reach = F.array_max(F.transform("sites", lambda s: sphere_distance_m(leads["_slat"], leads["_slon"], s["_slat"], s["_slon"])))
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di in (-1, 0, 1) for dj in (-1, 0, 1)])
    copied = clusters.select("_ci", "_cj", F.struct(leads.alias("leads"), reach.alias("reach"), "sites").alias("_cluster")).withColumn("_o", F.explode(offsets))
    cell = [(F.col(c) + F.col(f"_o.{o}")).alias(c) for c, o in (("_ci", "di"), ("_cj", "dj"))]
    return copied.groupBy(*cell).agg(F.collect_list("_cluster").alias("_near"))


def nearest(
    points: DataFrame,
    sites: DataFrame,
    point_id: str,
    site_key: list[str],
    point_lat: str = "latitude",
    point_lon: str = "longitude",
    site_lat: str = "lat",
    site_lon: str = "lon",
    levels: tuple[float, ...] | None = DEFAULT_LEVELS,
    broadcast_rows: int = BROADCAST_SITE_ROWS,
    carry: tuple[str, ...] = (),
    usable: tuple[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Closest site per located point: ``point_id``, ``carry`` columns, the site key and ``distance_m``.

    Ties on distance go to the smallest site key (nulls last). Points or
    sites without coordinates take no part. ``carry`` columns of the points
    ride along, which saves joining the result back to the points. ``usable``
    names a column of the sites and makes a condition from it, which may also use
    ``carry`` columns: a point passes over the sites that do not meet it. Every point should have
    some site that does, as one without is compared with all of them.
    """
    pts = points.select(
        F.col(point_id).alias("_pid"),
        F.col(point_lat).alias("_plat"),
        F.col(point_lon).alias("_plon"),
        *carry,
    ).where(F.col("_plat").isNotNull() & F.col("_plon").isNotNull())
    extra, allowed = ([usable[0]], usable[1]) if usable else ([], None)
    located = sites.select(*site_key, *extra, F.col(site_lat).alias("_slat"), F.col(site_lon).alias("_slon")).where(
        F.col("_slat").isNotNull() & F.col("_slon").isNotNull()
    )
    first = F.min(F.struct(F.lit(0).alias("_"), *_key_order(site_key))).alias("_key")
    st = pin(located.groupBy("_slat", "_slon", *extra).agg(first))
    # extent of the central 90% of sites, so a few stray positions do not coarsen the grid
    ext = st.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_slat", 0.05).alias("a"), F.percentile_approx("_slat", 0.95).alias("b"),
        F.percentile_approx("_slon", 0.05).alias("c"), F.percentile_approx("_slon", 0.95).alias("d"),
    ).first()
    site_rows = ext.n
    if site_rows == 0:
        raise ValueError("nearest: no located sites")
    if levels is None:
        levels = grid_levels(max(int(site_rows * 0.81), 1), (ext.b - ext.a) * (ext.d - ext.c))

    def candidate(lat: Column, lon: Column, key: Column) -> Column:
        return F.struct(sphere_distance_m(F.col("_plat"), F.col("_plon"), lat, lon).alias("d"), key.alias("key"))

    def closest(clusters: Column) -> Column:
        """The best candidate in ``clusters``, of which those that are too far away are passed over."""

        def measured(c: Column) -> Column:
            away = sphere_distance_m(F.col("_plat"), F.col("_plon"), c["leads"]["_slat"], c["leads"]["_slon"])
            return F.struct(away.alias("away"), (allowed(c["leads"][usable[0]]) if usable else F.lit(True)).alias("ok"), c["reach"].alias("reach"), c["sites"].alias("sites"))

        def best_of(sites: Column) -> Column:
            met = F.filter(sites, lambda s: allowed(s[usable[0]])) if usable else sites
            return F.array_min(F.transform(met, lambda s: candidate(s["_slat"], s["_slon"], s["_key"])))

        def search(near: Column) -> Column:
            bound = F.array_min(F.transform(near, lambda c: F.when(c["ok"], c["away"])))
            within = F.transform(F.array(bound), lambda b: F.filter(near, lambda c: b.isNull() | (c["away"] - c["reach"] <= b + MARGIN_M)))[0]
            return F.array_min(F.transform(within, lambda c: best_of(c["sites"])))

        return F.transform(F.array(F.transform(clusters, measured)), search)[0]

    settled: list[DataFrame] = []
    remaining = pts
    for g in levels:
        # far points see all sites in one cell: about as many clusters as each has sites are the least to compare
        near = _neighbourhoods(st, g, min(g / LEVEL_FACTOR, levels[0] / 2 * site_rows**0.25))
        if site_rows * 9 <= broadcast_rows:
            near = F.broadcast(near)
        probe = remaining.withColumns({"_ci": F.floor(F.col("_plat") / g), "_cj": F.floor(F.col("_plon") / g)})
        found = probe.join(near, ["_ci", "_cj"], "left").select("_pid", "_plat", "_plon", *carry, closest(F.col("_near")).alias("_best"))
        accepted = F.col("_best").isNotNull() & (F.col("_best.d") + MARGIN_M < _edge_radius_m(F.col("_plat"), F.col("_plon"), g))
        # pinned so the settled and the retried points come from one evaluation
        found = pin(found.withColumn("_ok", accepted))
        settled.append(found.where("_ok").drop("_ok"))
        remaining = found.where(~F.col("_ok")).select("_pid", "_plat", "_plon", *carry)
        if remaining.isEmpty():
            break
    else:
        every = remaining.crossJoin(F.broadcast(st) if site_rows <= broadcast_rows else st)
        cand = candidate(F.col("_slat"), F.col("_slon"), F.col("_key"))
        cand = F.when(allowed(F.col(usable[0])), cand) if usable else cand
        settled.append(every.groupBy("_pid", "_plat", "_plon", *carry).agg(F.min(cand).alias("_best")))

    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out.select(
        F.col("_pid").alias(point_id),
        *carry,
        *[F.col(f"_best.key.{k}").alias(k) for k in site_key],
        F.col("_best.d").alias("distance_m"),
    )


def grid_levels(sites: int, area_deg2: float) -> tuple[float, ...]:
    """Cell sizes from fine to coarse; the finest is about twice the mean site spacing."""
    spacing = math.sqrt(max(area_deg2, 1e-8) / sites)
    g = min(max(2.0 * spacing, 1e-4), COARSEST_CELL_DEG)
    out = [g]
    while out[-1] < COARSEST_CELL_DEG:
        out.append(out[-1] * LEVEL_FACTOR)
    return tuple(out)


def nearest_brute_force(points: DataFrame, sites: DataFrame, point_id: str, site_key: list[str], **cols) -> DataFrame:
    """Exact answer by pairing every point with every site; for checks on small inputs."""
    return nearest(points, sites, point_id, site_key, levels=(), **cols)


def filter_bbox(df: DataFrame, lat: str, lon: str, box=(39.5, 39.9, -9.0, -8.6)) -> DataFrame:
    """Rows inside an inclusive latitude/longitude box; the predicate reaches the scan."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return df.where(F.col(lat).between(lat_lo, lat_hi) & F.col(lon).between(lon_lo, lon_hi))


def rescale(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Min-max rescale each column into its target range; null stays null, a zero span gives null.

    The extremes are one global aggregate (a single small row), folded into
    the projection as literals.
    """
    aggs = []
    for c in ranges:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    ext = df.agg(*aggs).first()
    cols = {}
    for c, (lo, hi) in ranges.items():
        cmin, cmax = ext[f"{c}__lo"], ext[f"{c}__hi"]
        if cmin is None or cmax is None or cmax == cmin:
            cols[c] = F.lit(None).cast("double")
        else:
            cols[c] = F.lit(lo) + (F.col(c) - F.lit(cmin)) / F.lit(cmax - cmin) * F.lit(hi - lo)
    return df.withColumns(cols)
