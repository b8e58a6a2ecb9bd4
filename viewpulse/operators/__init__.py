"""DataFrame-to-DataFrame operators: aggregations, ranking, merges, sketches, reports."""
