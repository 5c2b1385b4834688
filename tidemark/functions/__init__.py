"""Column expressions: pure `Column -> Column` helpers that stay inside codegen."""
from tidemark.functions.numeric import pct_change, round_half_away
from tidemark.functions.paths import extract_date_from_path, is_json_path, json_entity

__all__ = [
    
    "pct_change", "round_half_away", "extract_date_from_path",
    "is_json_path", "json_entity",
]
