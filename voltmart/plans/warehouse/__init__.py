"""Medallion pipeline: scraped pages to CSV, bronze, silver, gold and the published views."""
