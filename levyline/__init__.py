"""Audit US sales tax on Spark: rates, exemptions, nexus and remittance."""

from levyline.operators.ledger import Ledger
from levyline.session import build_session

__all__ = ["Ledger", "build_session"]
