"""DataFrame operators: enrichment joins, ordered scans, request handling,
aggregations and audits over the warehouse tables."""
