"""Pass input columns through an operator as a single struct to avoid name collisions with its internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = "payload"


def pack_payload() -> Column:
    """Pack all columns into the payload struct."""
    return F.struct("*").alias(PAYLOAD)


def unpack_payload(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the payload's columns followed by ``added_cols``, which replace payload columns of the same name."""
    payload_cols = (
        name
        for name in df.schema[PAYLOAD].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(
        *(F.col(PAYLOAD)[name].alias(name) for name in payload_cols), *added_cols
    )
