"""Spark analytics for robot telemetry: Wi-Fi scans and odometry in, signal statistics, trajectories,
distance travelled and dashboard answers out.

Sub-packages:

* ``functions`` – column expressions (scan means, epoch formatting, pose parsing, word splitting).
* ``sources``   – reading and writing tables, topics, feeds and archives.
* ``operators`` – DataFrame-to-DataFrame transformations shared by batch and streaming jobs.
* ``streaming`` – Structured Streaming jobs built from the same operators.
* ``plans``     – end-to-end jobs that take a session and a folder of tables.
"""

__version__ = "0.1.0"
