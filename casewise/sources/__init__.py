"""Table schemas, readers and the validated ingest of raw extracts."""

from casewise.sources.schemas import PRIMARY_KEYS, REQUIRED, SCHEMAS
from casewise.sources.tables import Warehouse, warehouse

__all__ = ["SCHEMAS", "REQUIRED", "PRIMARY_KEYS", "Warehouse", "warehouse"]
