"""Input table schemas, interest classes and the feature vector layout."""

TRAIN, TEST = DATASETS = ("train", "test")

LOW, MEDIUM, HIGH = CLASSES = (0, 1, 2)
CLASS_NAMES = ("low", "medium", "high")
COUNT_COLUMNS = tuple(f"n_{name}" for name in CLASS_NAMES)

LISTING_TYPES = {
    "listing_id": "bigint",
    "manager_id": "string",
    "building_id": "string",
    "created": "string",
    "bathrooms": "double",
    "bedrooms": "double",
    "price": "double",
    "latitude": "double",
    "longitude": "double",
    "display_address": "string",
    "street_address": "string",
    "features": "array<string>",
    "photos": "array<string>",
    "description": "string",
}
LABELLED_LISTING_TYPES = {**LISTING_TYPES, "interest_level": "string"}

# The address columns are optional because no feature uses them.
REQUIRED_COLUMNS = tuple(
    name for name in LISTING_TYPES if not name.endswith("_address")
)
LABELLED_COLUMNS = (*REQUIRED_COLUMNS, "interest_level")

# Large columns mapped to their length features. Only the tags column also needs its contents.
LENGTH_FEATURES = {
    "features": "num_tags",
    "photos": "num_photos",
    "description": "description_length",
}
LENGTH_ONLY_COLUMNS = ("photos", "description")

VOCABULARY_SIZE = 20
TAG_SLOTS = tuple(f"tag_{tag_index:02d}" for tag_index in range(VOCABULARY_SIZE))

# The 35 features in vector order. Saved examples and forests depend on this order.
SLOTS = (
    "neighborhood",
    "manager_code",
    "created_month",
    "created_day",
    "created_hour",
    "bathrooms",
    "bedrooms",
    *TAG_SLOTS,
    "num_tags",
    "price",
    "price_per_room",
    "description_length",
    "num_photos",
    "listing_id",
    "manager_score",
    "building_score",
)

# Sort keys for a listing's updates and label events; the row with the highest key is the latest.
UPDATE_ORDER = ("updated_at", "update_id")
LABEL_ORDER = ("labelled_at", "event_id")

_LISTING_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in LISTING_TYPES.items())

TABLE_SCHEMAS = {
    "train_listings": f"row_id string, {_LISTING_FIELDS}, interest_level string",
    "test_listings": f"row_id string, {_LISTING_FIELDS}",
    "column_files": (
        "file_id bigint, dataset string, column_name string, arrived_at timestamp_ntz, body string"
    ),
    "listing_updates": (
        "update_id bigint, row_id string, updated_at timestamp_ntz, arrived_at timestamp_ntz, "
        + _LISTING_FIELDS
    ),
    "label_events": (
        "event_id bigint, row_id string, labelled_at timestamp_ntz, arrived_at timestamp_ntz, "
        "interest_level string"
    ),
    "example_lines": "line_id bigint, dataset string, line_text string",
    "saved_lookups": "line_id bigint, lookup_name string, line_text string",
    "saved_tags": "tag_no bigint, tag string",
    "saved_centers": "center_no bigint, longitude double, latitude double",
    "saved_forest": (
        "tree_no int, node_no int, is_leaf boolean, slot int, threshold double, "
        "categories array<double>, prediction double"
    ),
}
