"""DataFrame operators: joins, spatial lookups, scores, reports and models."""
