"""Name rules: shard file names and data-stage names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A shard file is '<prefix>_<digits>.npy' with a prefix of letters, digits and '_'.
SHARD_FILE_PATTERN = r"^[A-Za-z0-9_]+_([0-9]+)\.npy\z"


def is_shard_file(file_name: Column) -> Column:
    return F.coalesce(F.regexp_like(file_name, F.lit(SHARD_FILE_PATTERN)), F.lit(False))


def shard_number(file_name: Column) -> Column:
    """The number of a shard file, parsed so '_100000' sorts after '_99999'."""
    return F.regexp_extract(file_name, SHARD_FILE_PATTERN, 1).cast("decimal(38,0)").cast("long")


def shard_file_name(prefix: str, shard_id: Column) -> Column:
    """'<prefix>_<shard id zero-padded to 5 digits>.npy'."""
    return F.format_string(f"{prefix}_%05d.npy", shard_id)


def trimmed(name: Column) -> Column:
    """Name without outer white space."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def stage_key(name: Column) -> Column:
    """Stage names compare after trimming outer white space and ignoring case."""
    return F.lower(trimmed(name))
