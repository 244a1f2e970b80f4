"""Column-level functions: time bins, calendar fields, projection, hexagons, expressions."""
