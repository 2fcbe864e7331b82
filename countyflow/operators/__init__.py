"""DataFrame operators: enrichment joins, lookups, filters and county analytics."""
