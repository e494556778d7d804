"""Column expressions shared by the steps and jobs."""

from ferry.functions.text import code_upper, label_lower
from ferry.functions.types import target_type

__all__ = ["code_upper", "label_lower", "target_type"]
