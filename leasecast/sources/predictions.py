"""Write model predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leasecast.sources.tables import write_table
from leasecast.sources.text_lines import write_lines


def write_predictions(
    predictions: DataFrame, run: str, text_order: str | None = None
) -> DataFrame:
    """Write predictions with their keys to a run folder, and return the reloaded table.

    If ``text_order`` is given, also write just the predicted classes, one per line and sorted by
    that column, for consumers that match predictions to examples by position.
    """
    saved_df = write_table(predictions, f"{run}/predictions")
    if text_order:
        line = col("prediction").cast("double").cast("string")
        write_lines(saved_df, line, f"{run}/prediction_lines", text_order)
    return saved_df
