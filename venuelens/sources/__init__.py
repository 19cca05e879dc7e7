"""Table schemas, readers and writers."""

from venuelens.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS"]
