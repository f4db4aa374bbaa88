"""vendorsnap: reshape and reconcile multi-vendor entity snapshots on Spark.

The library turns long vendor deliveries (one row per cutoff, vendor, entity and
technology) into wide per-entity snapshots, parses the pipe-delimited extracts a
publishing service produces, and reconciles the two record by record across many
cutoff dates in one Spark job.  Everything is expressed with DataFrame and Spark
SQL operations so that Catalyst plans and distributes the work.
"""

from vendorsnap.spec import DEFAULT_SPEC, SnapshotSpec

__all__ = ["DEFAULT_SPEC", "SnapshotSpec"]
