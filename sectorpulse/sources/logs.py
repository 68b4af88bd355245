"""History logs exported as text, loaded back into typed rows.

Exported logs carry dates in several styles (``YYYY/MM/DD``, ``YYYY-M-D``,
``YYYYMMDD``) and numbers with thousands separators.  Loading parses dates
in any accepted style and numbers after removing commas; an empty or
unparseable cell becomes null.  Sheets edited by hand may also hold stray
characters around a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import number_or_null, number_within, parse_date

SECTOR_LOG_TYPES = {
    "position": "bigint",
    "batch_id": "bigint",
    "trade_date": "date",
    "sector": "string",
    "cap_band": "string",
    "advancers": "bigint",
    "decliners": "bigint",
    "return_pct": "double",
    "turnover": "bigint",
    "return_rank": "int",
}

MOMENTUM_LOG_TYPES = {
    "position": "bigint", "batch_id": "bigint", "trade_date": "date", "sector": "string", "turnover": "double", "ma_3": "double",
    "ma_5": "double", "ma_10": "double", "ma_20": "double", "ratio_5_20": "double", "ratio_3_10": "double",
}


def load_log_text(text: DataFrame, types: dict[str, str] = SECTOR_LOG_TYPES, hand_edited: bool = False) -> DataFrame:
    """Typed log rows from an all-text export; ``hand_edited`` ignores stray characters around numbers."""
    cols = []
    for name, kind in types.items():
        if kind == "date":
            cols.append(parse_date(name).alias(name))
        elif kind == "string":
            cols.append(F.col(name))
        else:
            number = number_within(name) if hand_edited else number_or_null(name, strip_commas=True)
            cols.append(number.cast(kind).alias(name))
    return text.select(*cols)
