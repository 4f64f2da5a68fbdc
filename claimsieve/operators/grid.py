"""A spatial grid with cells small enough that all points in a cell are within a given radius."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The number of nearby cells grows exponentially: 125 in three dimensions, thousands in five.
MAX_DIMENSIONS = 5


@dataclass(frozen=True)
class Grid:
    """Grid operations on points with an ``id``, a coordinate array ``x`` and a ``cell``."""

    dimensions: int
    radius: float

    def __post_init__(self) -> None:
        if not 1 <= self.dimensions <= MAX_DIMENSIONS:
            raise ValueError(
                f"A grid needs 1 to {MAX_DIMENSIONS} axes, not {self.dimensions}"
            )

    @property
    def side(self) -> float:
        """The cell side length, with a margin so a cell's points stay neighbours after rounding."""
        return self.radius / math.sqrt(self.dimensions) * (1 - 1e-6)

    @property
    def steps(self) -> list[tuple[int, ...]]:
        """The offsets from a cell to all cells that can contain a neighbour of its points."""
        max_offset = math.ceil(self.radius / self.side)
        return [
            offset
            for offset in itertools.product(
                range(-max_offset, max_offset + 1), repeat=self.dimensions
            )
            if math.hypot(*(max(abs(delta) - 1, 0) for delta in offset)) * self.side
            <= self.radius
        ]

    def cell(self, level: int = 0) -> Column:
        """Return the cell containing ``x``, with the side length halved ``level`` times."""
        return F.expr(self._array(f"floor(x[#] / {self.side!r}D * {2**level}D)"))

    def parent_cell(self) -> Column:
        """Return the cell that contains ``cell`` at the previous subdivision level."""
        return F.expr(self._array("shiftright(cell[#], 1)"))

    def spread_to_nearby_cells(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per offset in ``steps``, shifting its ``cell`` by that offset."""
        offsets = ", ".join(
            f"array({', '.join(map(str, offset))})" for offset in self.steps
        )
        return (
            df.selectExpr("*", f"explode(array({offsets})) AS step")
            .withColumn("cell", F.expr(self._array("cell[#] + step[#]")))
            .drop("step")
        )

    def summarize(self, points: DataFrame) -> DataFrame:
        """Aggregate each cell into a ``box``: its point count, lowest-id point and bounding box."""
        box = F.struct(
            F.expr("count(*) AS n"),
            F.expr("min(id) AS first_id"),
            F.expr(self._array("min_by(x[#], id)")).alias("sample"),
            F.expr(self._array("min(x[#])")).alias("low"),
            F.expr(self._array("max(x[#])")).alias("high"),
        )
        return points.groupBy("cell").agg(box.alias("box"))

    def points_close(self, a: str, b: str) -> Column:
        """Return whether two coordinate arrays are within the radius of each other."""
        return self._within_radius(f"{a}[#] - {b}[#]")

    def boxes_close(self, a: str, b: str) -> Column:
        """Return whether the minimum distance between two bounding boxes is within the radius."""
        gap = f"greatest({a}.low[#] - {b}.high[#], {b}.low[#] - {a}.high[#], 0)"
        return self._within_radius(gap)

    def _within_radius(self, gap: str) -> Column:
        return (
            F.sqrt(F.expr(" + ".join(self._per_axis(f"({gap}) * ({gap})"))))
            <= self.radius
        )

    def _array(self, template: str) -> str:
        return f"array({', '.join(self._per_axis(template))})"

    def _per_axis(self, template: str) -> list[str]:
        """Substitute each axis index for ``#``. Unlike a SQL lambda, this supports codegen."""
        return [template.replace("#", str(axis)) for axis in range(self.dimensions)]
