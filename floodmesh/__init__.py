"""floodmesh: flood-impact forecasting as Spark DataFrame jobs.

The package turns short-range streamflow forecasts, synthetic rating curves,
height-above-drainage terrain, census-tract vulnerability flags and archived
flood-extent polygons into flood depth, forecast confidence and classified
impact maps for many watersheds at once.

Layout:
  sources/    declared table schemas, readers, writers and landed-file parsing
  functions/  column expressions (path parsing, geometry, classing)
  operators/  DataFrame -> DataFrame building blocks (stencils, joins, regions)
  plans/      named jobs: each takes (spark, root, ...) and returns a DataFrame
  streaming/  Structured Streaming versions of the hourly jobs
"""

__all__ = ["config"]
