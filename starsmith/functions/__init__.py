"""Column expressions shared by the operators."""

from starsmith.functions.numeric import (
    band,
    clamp_score,
    raw_score,
    round2,
    star_label,
    zero_fill,
)
from starsmith.functions.errors import is_error
from starsmith.functions.json import json_player_id, with_message_checks

__all__ = [
    "band",
    "clamp_score",
    "raw_score",
    "round2",
    "star_label",
    "zero_fill",
    "is_error",
    "with_message_checks",
    "json_player_id",
]
