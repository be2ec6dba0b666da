"""The map grid: nearest-cell lookup (``GridSpec.with_cell``), cell centres and neighbours.

A grid has ``columns x rows`` cells of ``step_x x step_y`` on a plane whose
origin is the top-left corner (y grows downward). Cell ``i`` is centred at
``(step_x * (i mod columns) + step_x / 2, step_y * (i div columns) + step_y / 2)``.
A grid may carry one extra cell with its own centre and index.

A point belongs to the nearest centre by Euclidean distance; equal distances
go to the lower index; off-map points snap to the nearest centre; a NaN or
infinite coordinate gives cell 0 and a null one gives a null cell.

The lookup is a constant-time expression rather than a search over all
centres: the nearest centre of a regular grid is the nearest index along each
axis, and only the extra cell needs a second comparison. Points within
rounding of a cell edge are settled in exact decimal arithmetic on the
coordinates as written, so a point on an edge always takes the lower cell;
all others are settled in doubles. Centres and neighbour lists are Column
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.numbers import is_finite

# Coordinates are compared exactly as decimals with 16 fractional digits,
# enough for the shortest decimal form of any double of magnitude >= 1.
_AXIS_DECIMAL = "decimal(24,16)"
# The extra-cell test multiplies coordinates by centre offsets; 14 fractional
# digits keep the product within Spark's 38-digit decimals.
_PLANE_DECIMAL = "decimal(22,14)"
_EXACT_LIMIT = 1.0e6
# Quotients this close to a whole number are checked exactly against the cell edge.
_EDGE_TOLERANCE = 1e-9


def _dec(value: Decimal) -> Column:
    return F.lit(value)


@dataclass(frozen=True)
class ExtraCell:
    """A cell outside the regular lattice, with its own index and centre."""

    index: int
    x: Decimal
    y: Decimal


@dataclass(frozen=True)
class GridSpec:
    """A regular grid of cells on the map plane, with an optional extra cell."""

    columns: int = 100
    rows: int = 100
    step_x: Decimal = Decimal("34")
    step_y: Decimal = Decimal("24")
    extra: ExtraCell | None = ExtraCell(10000, Decimal("17"), Decimal("2412"))

    @property
    def lattice_cells(self) -> int:
        return self.columns * self.rows

    @property
    def cell_count(self) -> int:
        return self.lattice_cells + (1 if self.extra is not None else 0)

    @property
    def max_cell(self) -> int:
        top = self.lattice_cells - 1
        return max(top, self.extra.index) if self.extra is not None else top

    # ---------------------------------------------------------------- lookup
    def _axis_quotient(self, v: Column, step: Decimal, n: int) -> tuple[Column, Column]:
        """(clamped value, value / step); clamping never moves the nearest index."""
        fstep = float(step)
        vc = F.least(F.greatest(v, F.lit(-fstep)), F.lit(fstep * (n + 1)))
        return vc, vc / F.lit(fstep)

    @staticmethod
    def _axis_index(vc: Column, q: Column, step: Decimal, n: int) -> Column:
        """Index along one axis: the number of cell edges strictly below the value.

        The double quotient decides unless the value lies within rounding
        error of an edge; only then is the edge compared exactly in decimals.
        """
        approx = F.least(F.lit(n - 1), F.greatest(F.lit(0), F.ceil(q) - 1)).cast("int")
        near_edge = F.abs(q - F.rint(q)) < F.lit(_EDGE_TOLERANCE)
        vd = vc.try_cast(_AXIS_DECIMAL)
        next_edge = (approx + 1).cast("decimal(10,0)") * _dec(step)
        own_edge = approx.cast("decimal(10,0)") * _dec(step)
        exact = (
            F.when((approx < n - 1) & (vd > next_edge), approx + 1)
            .when((approx > 0) & (vd <= own_edge), approx - 1)
            .otherwise(approx)
        )
        return F.when(near_edge, exact).otherwise(approx)

    def _extra_wins(self, x: Column, y: Column, gx: Column, gy: Column) -> Column:
        """Whether the extra cell is nearer than lattice cell (gx, gy).

        |p - e|^2 < |p - c|^2  <=>  (cx - ex)(2x - ex - cx) + (cy - ey)(2y - ey - cy) < 0.
        The linear form is evaluated in doubles; when that is too close to 0 to
        trust and the point is near the map, it is evaluated exactly in decimals.
        """
        e = self.extra
        assert e is not None
        half_x, half_y = self.step_x / 2, self.step_y / 2
        fx = gx.cast("double") * float(self.step_x) + float(half_x)
        fy = gy.cast("double") * float(self.step_y) + float(half_y)
        term_x = (fx - float(e.x)) * (x * 2 - float(e.x) - fx)
        term_y = (fy - float(e.y)) * (y * 2 - float(e.y) - fy)
        approx = term_x + term_y
        unsure = F.abs(approx) <= (F.abs(term_x) + F.abs(term_y)) * F.lit(1e-12) + F.lit(1e-9)
        near = (F.abs(x) <= _EXACT_LIMIT) & (F.abs(y) <= _EXACT_LIMIT)
        cx = (gx.cast("decimal(10,0)") * _dec(self.step_x) + _dec(half_x)).cast("decimal(16,4)")
        cy = (gy.cast("decimal(10,0)") * _dec(self.step_y) + _dec(half_y)).cast("decimal(16,4)")
        ax = (cx - _dec(e.x)).cast("decimal(12,4)")
        ay = (cy - _dec(e.y)).cast("decimal(12,4)")
        bx = (x.try_cast(_PLANE_DECIMAL) * F.lit(Decimal(2)) - (cx + _dec(e.x))).cast("decimal(24,14)")
        by = (y.try_cast(_PLANE_DECIMAL) * F.lit(Decimal(2)) - (cy + _dec(e.y))).cast("decimal(24,14)")
        exact = ax * bx + ay * by
        lower_wins_tie = e.index < self.lattice_cells
        exact_wins = (exact <= 0) if lower_wins_tie else (exact < 0)
        approx_wins = (approx <= 0) if lower_wins_tie else (approx < 0)
        return F.when(unsure & near, exact_wins).otherwise(approx_wins)

    def with_cell(self, df: DataFrame, x: str = "x", y: str = "y", name: str = "cell") -> DataFrame:
        """Add ``name``: the INT index of the nearest cell centre to (x, y).

        Built in three projections (axis quotients, axis indices, cell) so
        each intermediate value is computed once per row; as one nested
        expression it would repeat them and outgrow generated-code limits.
        Works on batch and streaming DataFrames alike.
        """
        vx, qx = self._axis_quotient(F.col(x), self.step_x, self.columns)
        vy, qy = self._axis_quotient(F.col(y), self.step_y, self.rows)
        staged = df.withColumns({"_gvx": vx, "_gqx": qx, "_gvy": vy, "_gqy": qy})
        staged = staged.withColumns(
            {
                "_gx": self._axis_index(F.col("_gvx"), F.col("_gqx"), self.step_x, self.columns),
                "_gy": self._axis_index(F.col("_gvy"), F.col("_gqy"), self.step_y, self.rows),
            }
        )
        xc, yc, gx, gy = F.col(x), F.col(y), F.col("_gx"), F.col("_gy")
        lattice = gy * self.columns + gx
        if self.extra is not None:
            cell = F.when(self._extra_wins(xc, yc, gx, gy), F.lit(self.extra.index)).otherwise(lattice)
        else:
            cell = lattice
        cell = (
            F.when(xc.isNull() | yc.isNull(), F.lit(None))
            .when(~(is_finite(xc) & is_finite(yc)), F.lit(0))
            .otherwise(cell)
            .cast("int")
        )
        return staged.withColumn(name, cell).drop("_gvx", "_gqx", "_gvy", "_gqy", "_gx", "_gy")

    # --------------------------------------------------------------- centres
    def centre_x(self, cell: Column | str) -> Column:
        """DOUBLE x of a cell's centre."""
        cell = F.col(cell) if isinstance(cell, str) else cell
        lattice = (cell % self.columns).cast("double") * float(self.step_x) + float(self.step_x / 2)
        if self.extra is None:
            return lattice
        return F.when(cell == self.extra.index, F.lit(float(self.extra.x))).otherwise(lattice)

    def centre_y(self, cell: Column | str) -> Column:
        """DOUBLE y of a cell's centre."""
        cell = F.col(cell) if isinstance(cell, str) else cell
        lattice = F.floor(cell / self.columns).cast("double") * float(self.step_y) + float(self.step_y / 2)
        if self.extra is None:
            return lattice
        return F.when(cell == self.extra.index, F.lit(float(self.extra.y))).otherwise(lattice)

    def is_cell(self, cell: Column) -> Column:
        """True for a valid cell index of this grid."""
        ok = (cell >= 0) & (cell < self.lattice_cells)
        if self.extra is not None:
            ok = ok | (cell == self.extra.index)
        return ok

    # ------------------------------------------------------------ neighbours
    def _extra_neighbours(self) -> list[int]:
        """Lattice cells whose centres lie within one step of the extra centre on both axes."""
        e = self.extra
        assert e is not None
        found = []
        for gy in range(self.rows):
            cy = self.step_y * gy + self.step_y / 2
            if abs(cy - e.y) > self.step_y:
                continue
            for gx in range(self.columns):
                cx = self.step_x * gx + self.step_x / 2
                if abs(cx - e.x) <= self.step_x:
                    found.append(gy * self.columns + gx)
        return found

    def neighbours(self, cell: Column | str) -> Column:
        """ARRAY<INT> of the cells whose centres lie within one step on both axes, the cell included."""
        cell = F.col(cell) if isinstance(cell, str) else cell
        gx = cell % self.columns
        gy = F.floor(cell / self.columns).cast("int")
        around = []
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                nx, ny = gx + dx, gy + dy
                inside = (nx >= 0) & (nx < self.columns) & (ny >= 0) & (ny < self.rows)
                around.append(F.when(inside, (ny * self.columns + nx).cast("int")))
        lattice = F.filter(F.array(*around), lambda v: v.isNotNull())
        if self.extra is None:
            return lattice
        near_extra = self._extra_neighbours()
        with_extra = F.when(
            cell.isin(near_extra), F.concat(lattice, F.array(F.lit(self.extra.index)))
        ).otherwise(lattice)
        extra_own = F.array(*[F.lit(c) for c in near_extra + [self.extra.index]])
        return F.when(cell == self.extra.index, extra_own).otherwise(with_extra)


# The counting job's grid: 100 x 100 cells of 34 x 24 (integer steps of the
# 3480 x 2470 plane) plus cell 10000 centred at (17, 2412).
DEFAULT_GRID = GridSpec()
# The same lattice without the extra cell.
PLAIN_GRID = GridSpec(extra=None)
# 100 x 100 cells of 34.8 x 24.7 that cover the whole 3480 x 2470 plane.
FINE_GRID = GridSpec(step_x=Decimal("34.8"), step_y=Decimal("24.7"), extra=None)
# Size of the plane the grids are drawn on.
PLANE_WIDTH = 3480.0
PLANE_HEIGHT = 2470.0
