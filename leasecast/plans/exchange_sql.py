"""DuckDB SQL equivalents of the export jobs."""

from leasecast.plans.common_sql import ALL_LISTINGS, LABELLED_LISTINGS
from leasecast.plans.features_sql import FEATURES, with_features
from leasecast.plans.track_records_sql import READ_SAVED_LOOKUPS

EXPORT_COLUMN_FILES = f"""
SELECT * EXCLUDE label, dataset = 'train' AS has_label FROM ({ALL_LISTINGS})
"""

EXPORT_TRAINING_EXAMPLES = f"""
SELECT row_number() OVER (ORDER BY label, row_id) AS line_id, label, [{FEATURES}]::DOUBLE[] AS slots
FROM ({with_features(LABELLED_LISTINGS)})
"""

EXPORT_TEXT_ARTIFACTS = f"""
SELECT 'vocabulary' AS artifact, tag AS entry_key, tag_no::DOUBLE AS entry_value FROM saved_tags
UNION ALL
SELECT * FROM ({READ_SAVED_LOOKUPS})
"""
