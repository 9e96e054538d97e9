"""Point-in-interval range joins that avoid a cross join of moments and spans within each group.

A span's ``value`` applies strictly between ``since`` and ``until``; a null endpoint is unbounded. Indexing a group's
moments in order maps each span to an index range. As in a segment tree, that range is decomposed into aligned
segments of 1, 2, 4, ... moments, at most two per level, and each moment belongs to one segment per level. A segment
stores only spans that cover it fully, so no intermediate row outgrows an output row, regardless of the span count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.operators.ordering import running_total, top_per_group
from docketlake.operators.relations import join_lookup
from docketlake.workspace import checkpoint

# Tie-break order for simultaneous events, which makes both span endpoints exclusive.
_END, _MOMENT, _START = range(3)


def list_covering(moments: DataFrame, spans: DataFrame, group_key: str) -> DataFrame:
    """Return the sorted ``values`` of the covering spans for each distinct ``group_key`` and ``moment``.

    Duplicate spans count once. Moments that are null, have a null group key or match no span are omitted.
    """
    events = checkpoint(
        _with_moment_counts(_distinct(moments, group_key), spans, group_key)
    )
    moment_levels = events.where(F.col("kind") == _MOMENT).withColumn(
        "level", _explode_levels(F.col("total"))
    )
    moment_segments = moment_levels.select(
        group_key, "moment", "level", _segment_index(F.col("running") - 1).alias("run")
    )
    matches = join_lookup(
        moment_segments,
        _collect_values_by_segment(events, group_key),
        [group_key, "level", "run"],
    )
    return matches.groupBy(group_key, "moment").agg(
        F.sort_array(F.flatten(F.collect_list("values"))).alias("values")
    )


def list_first_covering(
    moments: DataFrame, spans: DataFrame, group_key: str, limit: int
) -> DataFrame:
    """Like ``list_covering``, but return only the first ``limit`` values per row.

    Every span is joined to every moment in its group, so use this only with few moments per group.
    """
    moment = F.col("moment")
    is_covered = (F.isnull("since") | (F.col("since") < moment)) & (
        F.isnull("until") | (moment < F.col("until"))
    )
    distinct_spans = spans.select(group_key, "since", "until", "value").distinct()
    matches = join_lookup(
        distinct_spans, _distinct(moments, group_key), [group_key]
    ).where(is_covered)
    top_matches = top_per_group(
        matches, [group_key, "moment"], ["value"], limit, "_place"
    )
    return top_matches.groupBy(group_key, "moment").agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )


def _distinct(moments: DataFrame, group_key: str) -> DataFrame:
    return moments.where(F.isnotnull("moment")).select(group_key, "moment").distinct()


def _with_moment_counts(
    moments: DataFrame, spans: DataFrame, group_key: str
) -> DataFrame:
    """Union moments with span endpoints and add the ``running`` and ``total`` moment counts per group."""

    def build_event(time_column: str, event_type: int) -> Column:
        return F.struct(
            F.col(time_column).alias("moment"), F.lit(event_type).alias("kind")
        )

    endpoints = F.inline(
        F.array(build_event("since", _START), build_event("until", _END))
    )
    span_events = spans.select(
        group_key, F.struct("since", "until", "value").alias("span"), endpoints
    )
    events = span_events.unionByName(
        moments.withColumn("kind", F.lit(_MOMENT)), allowMissingColumns=True
    )
    weighted = events.withColumn("weight", (F.col("kind") == _MOMENT).cast("long"))
    return running_total(weighted, [group_key], ["moment", "kind"], "weight")


def _collect_values_by_segment(events: DataFrame, group_key: str) -> DataFrame:
    """Collect the ``values`` of the spans that fully cover each segment (``level``, ``run``) but not its parent."""
    event_type = F.col("kind")
    running_count = F.col("running")
    ranges = (
        events.where(event_type != _MOMENT)
        .groupBy(group_key, "span")
        .agg(
            F.max(F.when(event_type == _START, running_count)).alias("start"),
            F.max(
                F.when(event_type == _END, F.nvl2("moment", running_count, "total"))
            ).alias("stop"),
        )
    )
    length = F.col("stop") - F.col("start")
    start = -_segment_index(-F.col("start"))
    stop = _segment_index(F.col("stop"))
    range_levels = (
        ranges.where(length > 0)
        .withColumn("level", _explode_levels(length))
        .where(start < stop)
    )
    boundary_segments = F.array_compact(
        F.array(F.when(start % 2 == 1, start), F.when(stop % 2 == 1, stop - 1))
    )
    segments = range_levels.withColumn("run", F.explode(boundary_segments))
    return segments.groupBy(group_key, "level", "run").agg(
        F.collect_list("span.value").alias("values")
    )


def _explode_levels(length: Column) -> Column:
    """Generate one row for each level whose segment size, ``2 ** level``, is at most ``length``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1))


def _segment_index(moment_index: Column) -> Column:
    return F.call_function("shiftright", moment_index, F.col("level"))
