"""tillwatch: invoice analytics and anomaly detection on Spark.

Purchase lines are rolled up into invoice features, clustered with k-means
and bisecting k-means, and scored against a distance threshold.  The same
logic runs over a live feed of purchase messages: invoices are assembled as
their lines arrive, invalid ones and cancellations are reported and outliers
are published.

Sub-packages:

* ``sources``   -- table, CSV and message-feed readers with explicit schemas
* ``functions`` -- column expressions (hour parsing, CSV decoding, distances,
  message text)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- whole jobs and named queries over a folder of tables
* ``streaming`` -- Structured Streaming versions of the monitoring job
"""

from tillwatch.config import Defaults, FEATURES

__all__ = ["Defaults", "FEATURES"]
