"""Film warehouse: cumulative actor snapshots, SCD Type 2 history and related reports."""
