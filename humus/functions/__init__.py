"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from humus.functions.numeric import clip, round_half_away, sigmoid
from humus.functions.text import strip_tags, trim_blank

__all__ = [
    "clip", "round_half_away", "sigmoid", "strip_tags", "trim_blank",
    
]
