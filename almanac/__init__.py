"""Change-aware ingestion and versioned publishing of data files on Apache Spark."""
