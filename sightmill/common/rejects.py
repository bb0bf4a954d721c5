"""Row-level error handling for invalid input.

A step that encounters a corrupt file or frame does not raise. It emits a row whose ``problem``
column describes the error, and downstream steps pass that row through. A single scan of the input
therefore yields both the results and the rejected rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sightmill.storage import materialize, replace_table

ERROR_COLUMN = "problem"


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows without an error, dropping the error column."""
    return df.filter(col(ERROR_COLUMN).isNull()).drop(ERROR_COLUMN)


def select_rejected_rows(df: DataFrame, *id_cols: str) -> DataFrame:
    """Return ``id_cols`` and the error column for the rows with an error."""
    return df.filter(col(ERROR_COLUMN).isNotNull()).select(*id_cols, ERROR_COLUMN)


def quarantine_rejected_rows(df: DataFrame, path: str, *id_cols: str) -> DataFrame:
    """Materialize ``df``, write its rejected rows to ``path`` and return the valid rows."""
    df = materialize(df)
    replace_table(select_rejected_rows(df, *id_cols), path)
    return filter_valid_rows(df)
