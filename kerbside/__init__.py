"""kerbside: Spark jobs that load street-level imagery metadata.

Areas of interest are split into degree cells (JSON entity responses) or web map
tiles (vector tiles). Raw responses are landed by dataset and run day, decoded
into features, staged, filtered by place and time, reprojected to Lambert-93 and
published. Every step is a DataFrame transformation, so it runs on a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
