"""DataFrame-to-DataFrame operators: ordering, statistics, bins, joins, smoothing."""
