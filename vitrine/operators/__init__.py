"""DataFrame-to-DataFrame transforms: star schema, KPIs, reports, change feeds, models."""
