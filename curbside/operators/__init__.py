"""DataFrame-to-DataFrame operators: silver tables, linkage, deduplication, reports, enrichment."""
