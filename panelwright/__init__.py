"""Statistical observations to analysis-ready panels, on Spark.

Reads raw observation lines (landed one by one, or as stored CSV response
bodies), normalises codes and numbers, drops invalid lines, resolves
duplicates deterministically, and builds long, wide and complete-case panels
with quality reports and chart-ready series.
"""
