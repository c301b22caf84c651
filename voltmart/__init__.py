"""Voltmart: a Spark warehouse for electric-vehicle listings, from scraped pages to dashboard views."""

__version__ = "0.1.0"
