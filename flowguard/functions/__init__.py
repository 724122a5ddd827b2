"""Column-level helpers used by the operators."""
from flowguard.functions.columns import (
    strip_ws, parse_finite_double, parse_decimal_long, flag_label, clean_attack_name,
    seeded_uniform, safe_div, clip01,
)
