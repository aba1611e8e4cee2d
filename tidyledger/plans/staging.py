"""Staged lines: landed export lines with text cut to its declared length and serial dates converted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.dates import serial_to_timestamp
from tidyledger.functions.text import cut_text
from tidyledger.operators.relational import spread_evenly
from tidyledger.plans.schema import SERIAL_DATE_COLUMNS, STAGED_COLUMNS, TEXT_LIMITS


def stage_lines(landed: DataFrame) -> DataFrame:
    """One staged row per landed row, repeats kept: strings cut to 255 code points (service codes
    to 50) with no other change, serial dates turned into timestamps, the rest unchanged.

    A pure projection: no shuffle, and Catalyst prunes it to the columns a later step reads.
    """
    out = []
    for name, typ in STAGED_COLUMNS:
        c = F.col(name)
        if name in TEXT_LIMITS:
            c = cut_text(c, TEXT_LIMITS[name])
        elif name in SERIAL_DATE_COLUMNS:
            c = serial_to_timestamp(c)
        out.append(c.cast(typ).alias(name))
    return landed.select(*out)


def write_staging(staged: DataFrame, path: str) -> DataFrame:
    """Write the staged lines, or some columns of them, once and return a reader over the written files.

    Every loader and check then reads this table instead of re-deriving it from the landed lines.
    Unevenly split lines are spread first, so that every later scan runs on all cores.
    """
    spread_evenly(staged).write.mode("errorifexists").parquet(path)
    return staged.sparkSession.read.schema(staged.schema).parquet(path)
