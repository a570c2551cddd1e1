"""Normalization for matching manually entered names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column | str) -> Column:
    """Lowercase a name, strip Spanish accents and combining marks, and trim and collapse spaces."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(name), "áéíóúüñ", "aeiouun"), r"[\x{0300}-\x{036F}]", ""
    )
    return F.trim(F.regexp_replace(unaccented, " +", " "))
