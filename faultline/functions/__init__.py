"""Column expressions shared by the operators."""

from faultline.functions.draws import normal, uniform, uniform_int, unit_draw
from faultline.functions.values import clip_to_band, is_missing, not_missing, present, utc_day

__all__ = [
    "clip_to_band",
    "is_missing",
    "normal",
    "not_missing",
    "present",
    "uniform",
    "uniform_int",
    "unit_draw",
    "utc_day",
]
