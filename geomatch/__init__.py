"""Space-and-time matching of moving points on Spark.

Pairs ride requests with the taxis that pass near them in time, over tables
and streams, and keeps the feeds, the matches and a searchable location
history as Spark tables. See the README for the jobs and how to run them.
"""
