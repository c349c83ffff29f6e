"""Text normal form for loose matching of song titles and artist names.

Unicode NFC, then surrounding white space removed, then case-folded.  Spark
has no NFC or full case folding built in, so this one step runs as an
Arrow-batched pandas UDF over whole column batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def normal_form(s: pd.Series) -> pd.Series:
    """NFC, strip, casefold; NULL stays NULL."""
    return s.str.normalize("NFC").str.strip().str.casefold()


#: Planned as non-deterministic, so that the optimizer neither repeats it nor moves it below a ``distinct``.
_once = normal_form.asNondeterministic()


def normalized(c: str | Column) -> Column:
    return _once(F.col(c) if isinstance(c, str) else c)
