"""DataFrame -> DataFrame operators: enrichment, deduplication, marts, reports, search."""
