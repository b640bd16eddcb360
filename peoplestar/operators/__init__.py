"""Generic Spark operators the warehouse jobs are built from."""

from .asof import attribute_as_of
from .keys import max_key, with_surrogate_key
from .scan import running_average
from .scd2 import apply_partial_updates, integrity_problems, refresh_from_snapshot
from .upsert import insert_ignore, upsert_dimension

__all__ = ["apply_partial_updates", "attribute_as_of", "insert_ignore", "integrity_problems", "max_key",
           "refresh_from_snapshot", "running_average", "upsert_dimension",
           "with_surrogate_key"]
