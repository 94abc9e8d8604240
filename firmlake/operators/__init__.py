"""DataFrame-to-DataFrame operators. They are independent of storage paths and persist only intermediate results."""
