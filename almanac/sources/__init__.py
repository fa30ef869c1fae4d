"""Data sources and sinks: input tables, the web, the object store and the warehouse."""
