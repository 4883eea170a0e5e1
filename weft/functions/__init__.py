"""Column expressions shared by the operators; all of them run inside the JVM."""

from weft.functions.columns import (
    damped,
    degree_product,
    log_gamma,
    node_id,
    pair_high,
    pair_low,
    require_degree,
    utc_day,
)

__all__ = ["damped", "degree_product", "log_gamma", "node_id", "pair_high", "pair_low", "require_degree", "utc_day"]
