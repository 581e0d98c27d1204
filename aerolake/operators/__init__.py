"""DataFrame-to-DataFrame operators over measurements, reports and listings."""
