"""Sources and sinks: Parquet tables, raw logger files, snapshots, GeoJSON."""
