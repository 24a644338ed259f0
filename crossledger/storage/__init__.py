"""Storage for intermediate results, reports, merged tables and published accounts."""
