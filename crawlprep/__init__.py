"""Turn raw web crawl deliveries into validated, date-partitioned document tables with PySpark."""

from crawlprep.jobs.curate import curate, publish
from crawlprep.operators.columns import InputRefused
from crawlprep.operators.enrich import documents
from crawlprep.operators.screening import GateFailed, RowCounts
from crawlprep.operators.validate import Rule, standard_rules
from crawlprep.sources.fetches import read_fetches
from crawlprep.storage.dated import DatedTable
from crawlprep.storage.quarantine import read_quarantine
from crawlprep.storage.releases import Releases
from crawlprep.storage.summaries import RunSummary

__all__ = [
    "DatedTable",
    "GateFailed",
    "InputRefused",
    "Releases",
    "RowCounts",
    "Rule",
    "RunSummary",
    "curate",
    "documents",
    "publish",
    "read_fetches",
    "read_quarantine",
    "standard_rules",
]
