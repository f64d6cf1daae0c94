"""Tables with atomic commits, and the shared working directory for jobs."""

from stocktide.sinks.table import Table, key_range
from stocktide.sinks.workspace import materialize, output_folder

__all__ = ["Table", "key_range", "materialize", "output_folder"]
