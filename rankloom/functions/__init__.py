"""Column expressions shared by readers and operators."""

from rankloom.functions.exact import fixed, fixed_from_double, fixed_lit, to_double
from rankloom.functions.hashing import unit_hash
from rankloom.functions.tokens import id_array, nonempty_tokens, strict_id_array

__all__ = ["fixed", "fixed_from_double", "fixed_lit", "to_double", "unit_hash", "id_array",
           "nonempty_tokens", "strict_id_array"]
