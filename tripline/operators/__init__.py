"""DataFrame transforms: conform, reports, zone lookups, data quality, audits, links, sketches."""
