"""Data sources and sinks: input tables, lake datasets and the relational serving store."""
