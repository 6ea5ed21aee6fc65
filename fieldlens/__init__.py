"""fieldlens: Spark jobs for rule-driven analysis of field survey exports.

Survey exports land as positional text tables (one row per CSV record, the
first record of each load holding the header names).  The package turns
those landing tables into current answers, catalogues, quality reports,
de-duplicated people and rule results, using only Spark's DataFrame, SQL
and Structured Streaming APIs so the same job runs on a laptop or a cluster.
"""

from fieldlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
