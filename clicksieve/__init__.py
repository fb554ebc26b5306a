"""Ad-click fraud analytics on Spark: ingest click logs, train download prediction models, build IP blocklists."""

__version__ = "0.1.0"
