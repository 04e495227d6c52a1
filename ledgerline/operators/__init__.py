"""DataFrame-to-DataFrame operators: cleaning, mapping, reports, KPIs, audits, loading."""
