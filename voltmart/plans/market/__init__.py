"""Market analysis: rankings, brand summaries, dashboard data and name matching."""
