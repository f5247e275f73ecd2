"""Inputs: the stored tables, landed submission lines and landing-zone listings."""

from cardsieve.sources.tables import SourceTables
from cardsieve.sources.submissions import read_submission_files
from cardsieve.sources.landing import landed_versions, list_landing_zone, scan_landing_zone

__all__ = ["SourceTables", "landed_versions", "list_landing_zone", "scan_landing_zone",
           "read_submission_files"]
