"""Source tables: declared schemas, readers and the dimension views derived from them."""

from exposurekit.sources.tables import SCHEMAS, Tables, read_table
from exposurekit.sources import views

__all__ = ["SCHEMAS", "Tables", "read_table", "views"]
