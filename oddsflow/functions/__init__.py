"""Column functions: JSON access, prices, times and text.

Each function builds a Catalyst expression from built-in functions, so it
stays inside whole-stage code generation and works in batch and streaming.
"""

from oddsflow.functions.json import (
    canonical_json,
    is_single_object,
    is_single_object_text,
    parse_document,
)
from oddsflow.functions.prices import best_price, ladder_field, pad_ladder
from oddsflow.functions.text import split_home_away, split_trim
from oddsflow.functions.time import (
    as_of_epoch,
    epoch_to_local,
    format_start_time,
    iso_to_epoch,
    iso_to_timestamp,
)

__all__ = [
    "as_of_epoch", "best_price", "canonical_json", "epoch_to_local", "format_start_time",
    "is_single_object", "is_single_object_text", "iso_to_epoch", "iso_to_timestamp",
    "ladder_field", "pad_ladder", "parse_document", "split_home_away", "split_trim",
]
