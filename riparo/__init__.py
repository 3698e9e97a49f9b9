"""riparo: data repair and operational ETL for a telecom CRM estate, on Spark.

The library finds inconsistent CRM records and builds patch feeds with audit
copies, selects and delivers documents for archival, validates CSV uploads in
batch or as a stream, flattens write-back error logs, reconciles the run
ledger and exports table snapshots.  Every job is a composition of DataFrame
operations, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
