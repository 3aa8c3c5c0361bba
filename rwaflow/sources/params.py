"""The regulatory parameter workbook: cutting blocks out of the cell grid, lookups and scalar settings.

The workbook lands as a long grid (sheet, row_no, a..aj). Each parameter table is a rectangle of that
grid; they sit side by side, so a shorter block leaves blank padding cells below it. All sixteen blocks are
cut in one scan by exploding an array with one entry per block and dropping rows outside it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rwaflow.functions.amounts import DECIMAL_PATTERN


@dataclass(frozen=True)
class Block:
    name: str
    sheet: str
    first_row: int
    columns: tuple[str, ...]


SHEET_REG = "9. REG TABLE"
SHEET_CAL = "7. REG TABLE CAL"
SHEET_RW = "8. ASSET MAPPING"

# Where each parameter table sits in the workbook: sheet, first data row (1-based) and grid columns.
BLOCKS: tuple[Block, ...] = (
    Block("rating_scale", SHEET_REG, 9, ("c", "d", "e")),
    Block("ccf_rates", SHEET_REG, 9, ("j", "k")),
    Block("haircut_rates", SHEET_REG, 9, ("m", "n")),
    Block("ltv_bands", SHEET_REG, 9, ("p", "q", "r")),
    Block("maturity_bands", SHEET_REG, 9, ("t", "u", "v")),
    Block("provision_bands", SHEET_REG, 9, ("x", "y", "z")),
    Block("settings", SHEET_REG, 9, ("af", "ag")),
    Block("retail_limits", SHEET_REG, 9, ("ai", "aj")),
    Block("counterparty_map", SHEET_CAL, 10, ("b", "c", "d")),
    Block("product_map", SHEET_CAL, 10, ("f", "g", "h")),
    Block("collateral_map", SHEET_CAL, 10, ("j", "k", "l")),
    Block("rating_map", SHEET_CAL, 10, ("n", "o")),
    Block("ccf_map", SHEET_CAL, 10, ("q", "r")),
    Block("haircut_map", SHEET_CAL, 10, ("t", "u")),
    Block("asset_class_map", SHEET_CAL, 10, ("w", "x", "y")),
    Block("risk_weights", SHEET_RW, 2, ("a", "b", "c")),
)

# Blocks read as scalars or band lists, which become literals in expressions.
SCALAR_BLOCKS = ("ltv_bands", "maturity_bands", "provision_bands", "settings", "retail_limits")

# A lookup map is broadcast when it has at most this many keys; larger maps fall back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def _not_blank(c):
    return F.coalesce(F.trim(c) != "", F.lit(False))


def load_parameter_blocks(grid: DataFrame) -> DataFrame:
    """parameter_load: one row per block and grid row at or below its first data row with a non-blank cell.

    Columns: block, ordinal (row_no minus the first data row), f1..f3 (cell text unchanged; f3 NULL for
    two-column blocks). Repeated keys stay.
    """
    entries = []
    for b in BLOCKS:
        cells = [F.col(c) for c in b.columns] + [F.lit(None).cast("string")] * (3 - len(b.columns))
        inside = (F.col("sheet") == b.sheet) & (F.col("row_no") >= b.first_row)
        non_blank = reduce(lambda x, y: x | y, [_not_blank(F.col(c)) for c in b.columns])
        entry = F.struct(
            F.lit(b.name).alias("block"),
            (F.col("row_no") - b.first_row).cast("int").alias("ordinal"),
            cells[0].alias("f1"),
            cells[1].alias("f2"),
            cells[2].alias("f3"),
        )
        entries.append(F.when(inside & non_blank, entry))
    needed = sorted({c for b in BLOCKS for c in b.columns} | {"sheet", "row_no"})
    return (
        grid.select(*needed)
        .select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.*")
    )


def unique_mapping(blocks: DataFrame) -> DataFrame:
    """One row per block and non-NULL key, the lowest ordinal winning as in a spreadsheet lookup.

    The key is f2 (the rating) for rating_scale and f1 for every other block.
    """
    keyed = blocks.withColumn(
        "map_key", F.when(F.col("block") == "rating_scale", F.col("f2")).otherwise(F.col("f1"))
    ).where(F.col("map_key").isNotNull())
    return keyed.groupBy("block", "map_key").agg(
        F.min(F.struct("ordinal", "f1", "f2", "f3")).alias("first")
    ).select("block", "map_key", "first.ordinal", "first.f1", "first.f2", "first.f3")


def _number(text: str | None) -> float | None:
    import re

    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.match(DECIMAL_PATTERN, t) else None


@dataclass(frozen=True)
class Rules:
    """Scalar settings and band tables read from the workbook."""

    fx_haircut: float | None
    mismatch_multiplier: float | None
    mismatch_cap: float | None
    retail_size_cap: float | None
    granularity_cap: float | None
    provision_bands: tuple  # (maximum, label) by ordinal, compared with <
    ltv_bands: tuple  # (maximum, label) in ordinal order, compared with <=
    maturity_bands: tuple  # (maximum, label) in ordinal order, compared with <=

    @staticmethod
    def from_rows(rows) -> "Rules":
        by_block: dict[str, dict[int, tuple]] = {}
        for r in rows:
            by_block.setdefault(r["block"], {})[r["ordinal"]] = (r["f1"], r["f2"], r["f3"])

        def cell(block: str, ordinal: int, field: int) -> float | None:
            row = by_block.get(block, {}).get(ordinal)
            return _number(row[field]) if row else None

        def ordered(block: str):
            return [by_block.get(block, {})[k] for k in sorted(by_block.get(block, {}))]

        provision = by_block.get("provision_bands", {})
        provision_all = tuple(
            (_number(provision[o][1]), provision[o][2]) if o in provision else (None, None) for o in range(max(provision, default=-1) + 1)
        )
        return Rules(
            fx_haircut=cell("settings", 0, 1),
            mismatch_multiplier=cell("settings", 1, 1),
            mismatch_cap=cell("settings", 2, 1),
            retail_size_cap=cell("retail_limits", 1, 1),
            granularity_cap=cell("retail_limits", 2, 1),
            provision_bands=provision_all,
            ltv_bands=tuple((_number(f3), f1) for (f1, _, f3) in ordered("ltv_bands")),
            maturity_bands=tuple((_number(f2), f3) for (_, f2, f3) in ordered("maturity_bands")),
        )


class ParameterSet:
    """The parameter workbook of one run: blocks, first-wins maps, scalar rules.

    Blocks and maps are derived once and kept in memory (the grid is a workbook, a few thousand cells).
    Map sizes are counted once so each lookup knows whether its map is small enough to broadcast.
    """

    def __init__(self, grid: DataFrame):
        self.grid = grid

    @cached_property
    def blocks(self) -> DataFrame:
        return load_parameter_blocks(self.grid).cache()

    @cached_property
    def maps(self) -> DataFrame:
        return unique_mapping(self.blocks).cache()

    @cached_property
    def map_sizes(self) -> dict[str, int]:
        return {r["block"]: r["count"] for r in self.maps.groupBy("block").count().collect()}

    @cached_property
    def rules(self) -> Rules:
        return Rules.from_rows(self.blocks.where(F.col("block").isin(*SCALAR_BLOCKS)).collect())

    def map(self, block: str) -> DataFrame:
        """The first-wins map of one block: map_key, ordinal, f1, f2, f3."""
        return self.maps.where(F.col("block") == block).drop("block")

    def is_small(self, block: str) -> bool:
        """Whether the block's map is within the broadcast bound (checked on its counted size)."""
        return self.map_sizes.get(block, 0) <= BROADCAST_MAX_ROWS

    @cached_property
    def lookup_table(self) -> DataFrame:
        """All first-wins maps keyed by `block <sep> key`, so every lookup of a plan joins the same table.

        Lookups then share one broadcast (Spark reuses identical exchanges) instead of one per map.
        """
        return self.maps.select(_lookup_key(F.col("block"), F.col("map_key")).alias("lookup_key"), "f1", "f2", "f3")

    @cached_property
    def lookup_table_is_small(self) -> bool:
        return sum(self.map_sizes.values()) <= BROADCAST_MAX_ROWS

    def lookup(self, df: DataFrame, block: str, key, outputs: dict[str, str], found: str | None = None) -> DataFrame:
        """Left lookup of `key` in the block's first-wins map.

        `outputs` maps new column names to map fields (f1..f3); `found`, when given, names a boolean that
        is true on a hit. A NULL key never matches; the map holds one row per key, so the grain of `df` is
        kept.
        """
        global _LOOKUP_SEQ
        _LOOKUP_SEQ += 1
        left_alias, right_alias, tmp = f"_lk_l{_LOOKUP_SEQ}", f"_lk_r{_LOOKUP_SEQ}", f"_lk_key{_LOOKUP_SEQ}"
        left = df.withColumn(tmp, _lookup_key(F.lit(block), key)).alias(left_alias)
        table = self.lookup_table
        if self.lookup_table_is_small:
            table = F.broadcast(table)
        right = table.alias(right_alias)
        joined = left.join(right, F.col(f"{left_alias}.{tmp}") == F.col(f"{right_alias}.lookup_key"), "left")
        extra = [F.col(f"{right_alias}.{src}").alias(dst) for dst, src in outputs.items()]
        if found:
            extra.append(F.col(f"{right_alias}.lookup_key").isNotNull().alias(found))
        return joined.select(f"{left_alias}.*", *extra).drop(tmp)


_LOOKUP_SEQ = 0
_KEY_SEPARATOR = "\u0001"


def _lookup_key(block, key):
    return F.concat(block, F.lit(_KEY_SEPARATOR), key)
