"""Words of people's names, as search terms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFD")  # Spark has no function for this


def name_words(*names: str) -> Column:
    """Distinct runs of letters and digits in the name columns, in lower case and without accents."""
    plain = F.lower(F.regexp_replace(_decomposed(F.concat_ws("\n", *names)), r"\p{M}+", ""))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
