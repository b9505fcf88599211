"""Reading the staffing tables and writing new snapshots of them."""

from .output import new_output_dir, output_root
from .snapshots import read_snapshot, write_snapshot
from .tables import SchemaMismatch, Tables, load_table, load_tables

__all__ = ["SchemaMismatch", "Tables", "load_table", "load_tables", "new_output_dir",
           "output_root", "read_snapshot", "write_snapshot"]
