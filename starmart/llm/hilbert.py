"""Hilbert curve index of a grid cell, computed as a column expression.

The curve visits the 2^n corners of a hypercube in Gray code order and recurses into the subcube at each corner, oriented
to keep the curve continuous (Hamilton, "Compact Hilbert Indices", 2006). The number of orientations is small, so one
transition table lookup per level gives both the next index digit and the next orientation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    get,
    getbit,
    lit,
    sequence,
    shiftright,
    struct,
)

MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at the given integer ``coordinates``, each less than ``2 ** bits``."""
    num_dims = len(coordinates)
    if not 1 <= num_dims <= MAX_DIMENSIONS or not 1 <= num_dims * bits <= 63:
        raise ValueError(
            f"a curve takes 1 to {MAX_DIMENSIONS} dimensions, with 1 to 63 bits in all"
        )
    num_corners = 1 << num_dims
    transitions = (
        _state_transition(state, corner, num_dims)
        for state in range(num_dims * num_corners)
        for corner in range(num_corners)
    )
    transition_table = expr(f"array({','.join(map(str, transitions))})")

    def descend(acc: Column, level: Column) -> Column:
        corner = sum(
            getbit(acc["cells"][axis], level) * (1 << axis) for axis in range(num_dims)
        )
        transition = get(transition_table, acc["state"] * num_corners + corner)
        return _traversal_state(
            acc["cells"],
            shiftright(transition, num_dims),
            acc["index"] * num_corners + transition % num_corners,
        )

    initial_state = _traversal_state(array(*coordinates), lit(0), lit(0).cast("long"))
    return aggregate(sequence(lit(bits - 1), lit(0)), initial_state, descend)["index"]


def _traversal_state(coordinates: Column, state: Column, index: Column) -> Column:
    return struct(
        coordinates.alias("cells"), state.alias("state"), index.alias("index")
    )


def _state_transition(state: int, corner: int, num_dims: int) -> int:
    """Return ``next_state << num_dims | digit``. A state encodes a subcube's exit axis and entry corner."""
    axis, entry_corner = divmod(state, 1 << num_dims)
    gray_codes = [i ^ i >> 1 for i in range(1 << num_dims)]
    digit = gray_codes.index(_rotate_left(corner ^ entry_corner, -axis - 1, num_dims))
    axis_offset = 0
    if digit:
        entry_corner ^= _rotate_left(gray_codes[digit - 1 & ~1], axis + 1, num_dims)
        odd_digit = digit - 1 | 1
        axis_offset = (odd_digit & ~(odd_digit + 1)).bit_length()
    return (
        (axis + axis_offset + 1) % num_dims << num_dims | entry_corner
    ) << num_dims | digit


def _rotate_left(corner: int, shift: int, num_dims: int) -> int:
    shift %= num_dims
    return (corner << shift | corner >> num_dims - shift) & (1 << num_dims) - 1
