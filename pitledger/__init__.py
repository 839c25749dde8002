"""Resolve, enrich, validate and report on haul-truck movements with PySpark."""

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.sources.schemas import SchemaError
from pitledger.sources.store import Store
from pitledger.sources.tables import Tables

__all__ = ["DEFAULT_RULES", "Enricher", "Rules", "SchemaError", "Store", "Tables"]
