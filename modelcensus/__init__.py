"""Spark jobs that inventory a machine-learning model registry.

This package exports the extraction entry points. See ``modelcensus.jobs`` for the full job catalog.
"""

from modelcensus.plans.extraction.ledger import Workspace, extract_workspaces
from modelcensus.plans.extraction.lineage import run_lineage
from modelcensus.plans.extraction.report import (
    build_report,
    extraction_summary,
    model_report,
    registry_csv_export,
    registry_report,
    version_metadata,
)
from modelcensus.session import build_session
from modelcensus.sources.registry import Registry

__all__ = [
    "Registry",
    "Workspace",
    "build_report",
    "build_session",
    "extract_workspaces",
    "extraction_summary",
    "model_report",
    "registry_csv_export",
    "registry_report",
    "run_lineage",
    "version_metadata",
]
