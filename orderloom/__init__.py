"""Order ingestion, maintenance and sales analytics for an online shop, built on PySpark."""

from orderloom.operators.scope import Scope
from orderloom.session import build_session
from orderloom.sources.store import Store

__all__ = ["Scope", "Store", "build_session"]
