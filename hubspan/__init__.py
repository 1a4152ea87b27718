"""hubspan: purchase analytics and outlier-robust k-center clustering on Spark DataFrames.

Two families of batch and streaming jobs live here:

* purchase analytics -- typed purchase tables (or raw feed lines), distinct
  product/customer pairs, distinct-buyer popularity, top-H reports, listings,
  incremental stores and streaming counts;
* k-center clustering with z outliers -- distance expressions over
  ``array<double>`` vectors, radius joins, nearest-center assignment, exact
  objectives, farthest-first traversal, weighted coresets and the radius-doubling
  greedy solver, both one-pass and two-round.

Every operator takes and returns DataFrames; the heavy work stays inside Spark.
"""

__version__ = "0.1.0"
