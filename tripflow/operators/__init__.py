"""DataFrame-to-DataFrame steps: record parsing, enrichment, de-duplication, analytics, ledger."""
