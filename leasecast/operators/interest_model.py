"""End-to-end listing scoring that combines feature encoding and forest prediction."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from leasecast.operators.features import FeatureEncoder, assemble_vector
from leasecast.operators.voting import Forest, predict_class


class InterestModel(NamedTuple):
    """A trained forest and the encoder that produced its training features."""

    encoder: FeatureEncoder
    forest: Forest

    def score_complete(self, listings: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``row_id``, ``keep_cols``, features, votes and prediction of complete listings."""
        features = self.encoder.encode_complete(listings, *keep_cols)
        return predict_class(self.forest, assemble_vector(features))

    def score_all(self, listings: DataFrame, *keep_cols: str) -> DataFrame:
        """Score all listings, keeping incomplete ones with a null prediction."""
        return predict_if_complete(
            self.forest, self.encoder.encode(listings, *keep_cols)
        )


def predict_if_complete(forest: Forest, features: DataFrame) -> DataFrame:
    """Add a ``prediction`` column to encoded listings, set to null for incomplete listings."""
    scored_df = predict_class(forest, assemble_vector(features)).drop("votes")
    return scored_df.withColumn(
        "prediction", when(col("is_complete"), col("prediction"))
    )
