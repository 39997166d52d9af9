"""A regular latitude/longitude grid for spatial binning."""

MAP_CELL_MICRODEGREES = 5000

# SQL array of the (dy, dx) offsets of a cell and its eight neighbours.
NEIGHBOUR_OFFSETS = "array({})".format(
    ", ".join(
        f"struct({dy} AS dy, {dx} AS dx)" for dy in (-1, 0, 1) for dx in (-1, 0, 1)
    )
)


def cell_index(degrees: str, microdegrees: int | str = MAP_CELL_MICRODEGREES) -> str:
    """Return the grid row or column index of a coordinate.

    Rounding to whole microdegrees assigns points on a cell boundary consistently.
    """
    return f"int(floor(round({degrees} * 1000000) / {microdegrees}))"


def grid_cell_columns(
    microdegrees: int | str = MAP_CELL_MICRODEGREES,
) -> dict[str, str]:
    """Return the ``cell_y`` and ``cell_x`` expressions for the ``lat`` and ``lon`` columns."""
    return {
        "cell_y": cell_index("lat", microdegrees),
        "cell_x": cell_index("lon", microdegrees),
    }


def cell_centre(index: str, microdegrees: int = MAP_CELL_MICRODEGREES) -> str:
    """Return the centre coordinate of a grid row or column, in degrees."""
    return f"({index} + 0.5D) / (1000000D / {microdegrees})"
