"""Read-only queries over the rental tables: reports, views, billing and audits."""
