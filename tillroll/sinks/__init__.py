"""Writers: delimited and columnar files, warehouse tables, per-row actions."""
