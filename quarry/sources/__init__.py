"""Readers of landed extracts and the committed lake zones."""

from quarry.sources.extracts import csv_ingest, read_extract, source_fingerprint
from quarry.sources.lake import Commit, Lake, fingerprint

__all__ = ["Commit", "Lake", "csv_ingest", "fingerprint", "read_extract", "source_fingerprint"]
