"""Column expressions shared by the operators; all run inside the JVM."""

from abunda.functions.columns import (
    hash_draw, hash_key, nan_to_null, ratio_or_zero, species_name,
)

__all__ = ["hash_draw", "hash_key", "nan_to_null", "ratio_or_zero", "species_name"]
